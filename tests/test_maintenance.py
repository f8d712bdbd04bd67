"""Backfill from documents, date partitioning and repair, against independent counts."""

from __future__ import annotations

import duckdb
import pytest

from plover.plans import maintenance
from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.schemas import BASE_TABLES
from plover.sources.store import ParquetStore

FIRST_TAG = "CASE WHEN len(hashtags) > 0 THEN hashtags[1] ELSE 'NoHashtag' END"
EXPECTED_ADDED = {
    "raw_tweets": f"""
        SELECT count(DISTINCT id_str) FROM tweets
        WHERE id_str IS NOT NULL AND coalesce(length(id_str) <= 20, true) AND coalesce(length(created_at) <= 50, true)
          AND coalesce(length({FIRST_TAG}) <= 255, true) AND coalesce(length("user".id_str) <= 20, true)
          AND coalesce(length("user".screen_name) <= 50, true) AND coalesce(length(lang) <= 10, true)
          AND id_str NOT IN (SELECT id_str FROM raw_tweets)""",
    "processed_tweets": f"""
        SELECT count(DISTINCT id_str) FROM tweets
        WHERE id_str IS NOT NULL AND coalesce(length(id_str) <= 20, true) AND coalesce(length("user".screen_name) <= 50, true)
          AND coalesce(length({FIRST_TAG}) <= 255, true) AND coalesce(length(created_at) <= 50, true)
          AND id_str NOT IN (SELECT tweet_id FROM processed_tweets)""",
    "analytics_data": """
        SELECT count(DISTINCT 'analytics_' || id_str) FROM tweets
        WHERE id_str IS NOT NULL AND coalesce(length(created_at) <= 50, true) AND coalesce(length("user".id_str) <= 20, true)
          AND coalesce(length("user".screen_name) <= 50, true) AND coalesce(length(lang) <= 10, true)
          AND length(CASE WHEN "user".location IS NULL OR "user".location = '' THEN 'Unknown' ELSE "user".location END) <= 100""",
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_backfill_counts_and_rerun(spark, data_dir, scratch, sf):
    root = f"{data_dir}/{sf}"
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    for t in BASE_TABLES:
        store.append(parquet_store(spark, root).read(t), t)
    tweets = parquet_store(spark, root).read("tweets")
    got = {r.table_name: r.rows_added for r in maintenance.backfill_tweet_files(spark, tweets, store).collect()}
    con = duckdb.connect()
    for t in ["tweets", *BASE_TABLES]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = {t: con.execute(q).fetchone()[0] for t, q in EXPECTED_ADDED.items()}
    assert got == want
    for t in BASE_TABLES:
        before = parquet_store(spark, root).read(t).count()
        assert store.read(t).count() == before + got[t]
    again = {r.table_name: r.rows_added for r in maintenance.backfill_tweet_files(spark, tweets, store).collect()}
    assert again == {t: 0 for t in BASE_TABLES}
    ids = [r.id for r in store.read("analytics_data").select("id").collect()]
    assert len(ids) == len(set(ids))
