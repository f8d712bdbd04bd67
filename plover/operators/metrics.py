"""Event-time extents, arrival rates and storage per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions import bytes_to_mb, event_time, recent_cutoff, seconds_between


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """A reference instant: a timezone-aware datetime, UTC text, or now when None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of)


def recent(analytics: DataFrame, as_of: dt.datetime | str | None = None, lookback: str = "1 hour") -> DataFrame:
    """Rows whose parsed event time is at or after ``as_of - lookback``; no upper bound.

    Adds ``event_time``. Rows whose time text does not parse are left out.
    """
    cutoff = recent_cutoff(as_of_column(as_of), lookback)
    return analytics.withColumn("event_time", event_time("timestamp")).where(F.col("event_time") >= cutoff)


def mode_extents(analytics: DataFrame, as_of: dt.datetime | str | None = None, lookback: str = "1 hour") -> DataFrame:
    """Two rows, ``batch`` (all rows) and ``streaming`` (rows since ``as_of - lookback``).

    ``mode, tweet_count, start_time, end_time``. Both modes come from one scan: the recent
    subset is a conditional aggregate, and the two result rows are unpacked from the
    single aggregate row, so an empty table or an empty window still yields its row.
    """
    et = F.col("_et")
    is_recent = et >= recent_cutoff(as_of_column(as_of), lookback)
    agg = analytics.select(event_time("timestamp").alias("_et")).agg(
        F.count("*").alias("b_n"),
        F.min(et).alias("b_lo"),
        F.max(et).alias("b_hi"),
        F.count_if(is_recent).alias("s_n"),
        F.min(F.when(is_recent, et)).alias("s_lo"),
        F.max(F.when(is_recent, et)).alias("s_hi"),
    )
    rows = F.array(
        F.struct(F.lit("batch").alias("mode"), F.col("b_n").alias("tweet_count"), F.col("b_lo").alias("start_time"), F.col("b_hi").alias("end_time")),
        F.struct(F.lit("streaming").alias("mode"), F.col("s_n").alias("tweet_count"), F.col("s_lo").alias("start_time"), F.col("s_hi").alias("end_time")),
    )
    return agg.select(F.inline(rows))


def mode_throughput(analytics: DataFrame, as_of: dt.datetime | str | None = None, lookback: str = "1 hour") -> DataFrame:
    """:func:`mode_extents` plus ``span_seconds`` and ``tweets_per_second``.

    The rate is posts per second of event time, an arrival rate of the data, defined only
    when both the count and the span are positive.
    """
    ext = mode_extents(analytics, as_of, lookback)
    span = seconds_between("start_time", "end_time")
    return ext.withColumn("span_seconds", span).withColumn(
        "tweets_per_second",
        F.when(
            (F.col("tweet_count") > 0) & (F.col("span_seconds") > 0),
            F.col("tweet_count").cast("double") / F.col("span_seconds").cast("double"),
        ),
    )


def table_storage(per_table: DataFrame) -> DataFrame:
    """Add the ``total`` row and ``size_mb`` to ``table_name, table_rows, size_bytes`` rows."""
    total = per_table.agg(
        F.lit("total").alias("table_name"),
        F.coalesce(F.sum("table_rows"), F.lit(0)).cast("bigint").alias("table_rows"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
    )
    both = per_table.select("table_name", "table_rows", "size_bytes").unionByName(total)
    return both.withColumn("size_mb", bytes_to_mb("size_bytes"))
