"""Skew-safe ordered computations agree with a plain window and do not depend on partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from plover.operators.sequences import prefix_sums


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    # One hot group holds about a third of all rows; null is a group too; some values are null.
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rnd.randint(0, 40)}")
        v = None if i % 11 == 0 else rnd.randint(-5, 100)
        rows.append((g, rnd.randint(0, 50), i, v))
    return spark.createDataFrame(rows, "g string, t int, id int, v int")


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_prefix_sums_match_window(spark, skewed, partitions):
    got = prefix_sums(skewed, ["g"], ["t", "id"], {"n": F.lit(1).cast("bigint"), "s": F.col("v").cast("bigint")}, partitions)
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = skewed.select("*", F.count("*").over(w).alias("n"), F.sum(F.col("v").cast("bigint")).over(w).alias("s"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_previous_values_match_lag(spark, skewed, partitions):
    from plover.operators.sequences import previous_values

    got = previous_values(skewed, ["g"], ["t", "id"], {"prev_v": "v", "prev_id": "id"}, partitions)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = skewed.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("columns", [["id", "n"], ["id", "t", "n", "s"]])
def test_prefix_sums_do_not_depend_on_the_plan(spark, data_dir, columns):
    """Enough rows for sampled slice bounds, with any choice of columns, and exchanges not reused."""
    rows = spark.read.parquet(f"{data_dir}/sf0.1/analytics_data.parquet").select(
        F.col("user_id").alias("g"), F.col("timestamp").alias("t"), "id", "engagement", "location"
    )
    sums = {"n": F.lit(1).cast("bigint"), "s": F.col("engagement").cast("bigint")}
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("id", "t", F.count("*").over(w).alias("n"), F.sum("engagement").over(w).alias("s")).select(*columns)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = prefix_sums(rows, ["g"], ["t", "id"], sums).select(*columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
