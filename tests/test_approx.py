"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from plover.plans import analyses


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_estimates_within_five_percent(spark, root):
    from pyspark.sql import functions as F

    rows = analyses._analytics(spark, root)
    truth = {r[0]: r[1] for r in rows.groupBy("language").agg(F.count_distinct("username")).collect()}
    for r in analyses.approx_distinct_users_by_language(spark, root).collect():
        assert abs(r.users_estimate - truth[r.language]) <= 0.05 * truth[r.language] + 1e-9


def test_dimension_estimates(spark, root):
    from pyspark.sql import functions as F

    rows = analyses._analytics(spark, root)
    exact = rows.agg(*[F.count_distinct(c) for c in ("username", "language", "location")]).collect()[0]
    est = analyses.approx_dimension_totals(spark, root).collect()[0]
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.05 * x


def test_top_hashtags_bounds(spark, root):
    from pyspark.sql import functions as F

    tags = analyses._tweets(spark, root).select(F.explode("hashtags").alias("t")).where("t is not null and t <> ''")
    counts = {r.t: r["count"] for r in tags.groupBy("t").count().collect()}
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    got = analyses.approx_top_hashtags(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    listed = {r.tag for r in got}
    for r in got:
        assert abs(r.count_estimate - counts[r.tag]) <= 0.001 * n
        assert counts[r.tag] >= tenth - 0.002 * n
    for t, c in counts.items():
        if c > tenth + 0.002 * n:
            assert t in listed


def test_quantiles_within_rank_error(spark, root):
    rows = analyses._analytics(spark, root).where("engagement is not null").select("language", "engagement").collect()
    groups = {}
    for lang, e in rows:
        groups.setdefault(lang, []).append(e)
    for r in analyses.approx_engagement_quantiles(spark, root).collect():
        vals = sorted(groups[r.language])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.language, p)
            assert not math.isnan(v)
