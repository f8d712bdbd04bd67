"""Predicted engagement: better than the median, blind to what it predicts, and the same once loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plover.plans.catalog import parquet_store
from plover.plans.prediction import learn_engagement, load_model, predict_engagement, split_at

SINCE = dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc)


def test_beats_the_median_and_covers_every_later_post(spark, data_dir, scratch):
    analytics = parquet_store(spark, f"{data_dir}/sf0.01").read("analytics_data")
    later = split_at(analytics, SINCE)[1]
    got = predict_engagement(spark, analytics, SINCE, f"{scratch}/model")
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in later.collect())
    assert got.where("predicted is null or predicted < 0 or isnan(predicted)").count() == 0
    error = spark.read.parquet(f"{scratch}/model/error").first()
    assert error.posts == later.where("engagement is not null").count()
    assert error.model_error <= 0.8 * error.median_error


def test_later_engagement_has_no_influence(spark, data_dir, scratch):
    analytics = parquet_store(spark, f"{data_dir}/sf0.001").read("analytics_data")
    known, later = split_at(analytics, SINCE)
    changed = known.unionByName(later.withColumn("engagement", F.lit(7)))
    one = {r.id: round(r.predicted, 6) for r in predict_engagement(spark, analytics, SINCE, f"{scratch}/one").collect()}
    two = {r.id: round(r.predicted, 6) for r in predict_engagement(spark, changed, SINCE, f"{scratch}/two").collect()}
    assert one == two


def test_unknown_accounts_and_nulls(spark, scratch):
    schema = "id bigint, user_id string, followers int, engagement int"
    known = spark.createDataFrame([(k, f"u{k % 3}", 10 * k, k) for k in range(30)] + [(90, None, None, 5)], schema)
    learn_engagement(known).save(f"{scratch}/model")
    asked = [(1, "new", 5, None), (2, None, None, None), (3, "new", 5, 9), (4, "u1", -4, None), (5, "u1", 2**31 - 1, None)]
    got = {r.id: r.predicted for r in load_model(spark, f"{scratch}/model").predict(spark.createDataFrame(asked, schema)).collect()}
    assert len(got) == 5 and all(p is not None and p >= 0 for p in got.values())
    assert got[1] == got[3]
