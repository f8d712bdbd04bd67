"""Data-quality reports: gaps between tables, replayed rows, repeated keys and bad time texts.

All of them are grouped aggregates (no self-joins), so copies of one record meet in one
aggregate after a map-side combine, however many copies there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions import event_time, utc_offset
from plover.operators.decode import ARRIVED_AT, decode_messages
from plover.schemas import ANALYTICS, SHAPES

ANALYTICS_VALUES = ANALYTICS.names  # every analytics column but the row id


def store_coverage_gaps(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Post ids stored in exactly one of raw_tweets and processed_tweets.

    A union of the two key columns, tagged by table, grouped by id: one shuffle of
    the two id columns and no join.
    """
    ids = raw.select(F.col("id_str").alias("post_id"), F.lit(True).alias("r"), F.lit(False).alias("p")).unionByName(
        processed.select(F.col("tweet_id").alias("post_id"), F.lit(False).alias("r"), F.lit(True).alias("p"))
    )
    seen = ids.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.bool_or("r").alias("in_raw"), F.bool_or("p").alias("in_processed")
    )
    return seen.where(F.col("in_raw") != F.col("in_processed"))


def analytics_replay_duplicates(analytics: DataFrame) -> DataFrame:
    """Groups of analytics rows equal in every column but ``id`` (nulls equal), with 2+ rows."""
    groups = analytics.groupBy(*ANALYTICS_VALUES).agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    return groups.where(F.col("copies") >= 2)


def dedupe_analytics(analytics: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per group of rows equal in all columns but ``id``: the one with the smallest id.

    ``carry`` names further columns to keep from that row (``min_by`` in the same aggregate).
    """
    kept = analytics.groupBy(*ANALYTICS_VALUES).agg(
        F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in carry]
    )
    return kept.select("id", *carry, *ANALYTICS_VALUES)


def screen_name_collisions(raw: DataFrame) -> DataFrame:
    """Screen names used by two or more account ids, with their post counts."""
    named = raw.where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull())
    names = named.groupBy("user_name").agg(
        F.count_distinct("user_id").alias("accounts"), F.count("*").alias("posts")
    )
    return names.where(F.col("accounts") >= 2)


def tweet_file_duplicates(tweets: DataFrame) -> DataFrame:
    """Post ids occurring more than once in the input files, with their distinct versions.

    A version is the whole document except ``source_file``; nulls compare equal and lists
    compare element by element.
    """
    doc = F.struct(*[c for c in tweets.columns if c != "source_file"])
    per_id = tweets.where(F.col("id_str").isNotNull()).groupBy("id_str").agg(
        F.count("*").alias("copies"), F.count_distinct(doc).alias("versions")
    )
    return per_id.where(F.col("copies") >= 2)


def message_key_repeats(messages: DataFrame) -> DataFrame:
    """Keys sent more than once on a topic: copies, distinct values (null counted), time range."""
    keyed = messages.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct("value")).alias("distinct_values"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    repeated = keyed.where(F.col("copies") >= 2)
    return repeated.select(
        "topic",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        "copies",
        "distinct_values",
        "first_time",
        "last_time",
    )


def time_outcome(text: str) -> F.Column:
    """``utc``, ``offset``, ``invalid`` or ``null`` for a post time text."""
    c = F.col(text)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(event_time(c).isNull(), F.lit("invalid"))
        .when(utc_offset(c) == F.lit("+0000"), F.lit("utc"))
        .otherwise(F.lit("offset"))
    )


def time_text_quality(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per table and time-text outcome; ``tables`` maps a name to (rows, time column)."""
    parts = [
        df.select(F.lit(name).alias("table_name"), time_outcome(col).alias("outcome"))
        for name, (df, col) in tables.items()
    ]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("table_name", "outcome").agg(F.count("*").alias("rows"))


def late_arrivals(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per topic: messages with a post time, those arriving over an hour later, worst delay.

    Delay is whole seconds (rounded down) from the post time to the message timestamp.
    """
    parts = []
    for shape in SHAPES:
        d = decode_messages(messages, shape)
        post = event_time(shape.time_column)
        delay = F.floor((F.unix_micros(ARRIVED_AT) - F.unix_micros(post)) / F.lit(1_000_000)).cast("bigint")
        parts.append(d.select("topic", delay.alias("delay")))
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("topic").agg(
        F.count("delay").alias("timed"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )
