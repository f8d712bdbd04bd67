"""Report jobs over a folder of stored tables.

Each function takes the session and the folder holding the Parquet tables and returns the
report as a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import event_time
from plover.operators import decode as dec
from plover.operators import leaderboards as lb
from plover.operators import metrics as met
from plover.operators import reports as rep
from plover.operators import shapes
from plover.plans.catalog import parquet_store, stored_columns
from plover.schemas import ANALYTICS, BASE_TABLES, PROCESSED, RAW


def _analytics(spark: SparkSession, root: str) -> DataFrame:
    return stored_columns(parquet_store(spark, root).read(ANALYTICS.table), ANALYTICS.table)


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return stored_columns(parquet_store(spark, root).read(PROCESSED.table), PROCESSED.table)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return stored_columns(parquet_store(spark, root).read(RAW.table), RAW.table)


def tweets_table(spark: SparkSession, root: str) -> DataFrame:
    """The input documents kept as a table (one row per document, with its source file)."""
    return parquet_store(spark, root).read("tweets")


def messages_table(spark: SparkSession, root: str) -> DataFrame:
    """The message log kept as a table (key, value, topic, partition, offset, timestamp)."""
    return parquet_store(spark, root).read("messages")


# --- shapes and decoding ---------------------------------------------------------------


def flatten_raw(spark: SparkSession, root: str) -> DataFrame:
    """The input documents as nine-column raw rows."""
    return shapes.to_raw(tweets_table(spark, root))


def flatten_processed(spark: SparkSession, root: str) -> DataFrame:
    """The input documents as seven-column processed rows."""
    return shapes.to_processed(tweets_table(spark, root))


def flatten_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The input documents as seven-column analytics rows."""
    return shapes.to_analytics(tweets_table(spark, root))


def decode_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every raw_tweets message decoded, with its position and corrupt flag."""
    return dec.decoded_view(dec.decode_messages(messages_table(spark, root), RAW), RAW)


def decode_processed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every processed_tweets message decoded, with its position and corrupt flag."""
    return dec.decoded_view(dec.decode_messages(messages_table(spark, root), PROCESSED), PROCESSED)


def decode_analytics_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every analytics message decoded, with its key, position and corrupt flag."""
    return dec.decoded_view(dec.decode_messages(messages_table(spark, root), ANALYTICS), ANALYTICS)


def split_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message ingestion diverts, with the first reason it fails."""
    return dec.rejected_messages(messages_table(spark, root))


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Diverted messages per topic and reason, and their share of the topic."""
    return dec.rejects_by_reason(messages_table(spark, root))


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Each stored raw post's time text with its parsed UTC event time."""
    return _raw(spark, root).select("id_str", "created_at", event_time("created_at").alias("event_time"))


def recent_analytics(
    spark: SparkSession, root: str, as_of: dt.datetime | str | None = None, lookback: str = "1 hour"
) -> DataFrame:
    """Analytics rows posted at or after ``as_of`` minus ``lookback``, with their event time."""
    return met.recent(_analytics(spark, root), as_of, lookback)


# --- history reports -------------------------------------------------------------------


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-screen-name report, ranked by total engagement."""
    return lb.ranked(rep.user_stats(_analytics(spark, root)), "total_engagement", "username")


def engagement_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and maximum retweets and likes over stored processed posts."""
    return rep.engagement_stats(_processed(spark, root))


def language_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-language report, ranked by posts."""
    return lb.ranked(rep.language_stats(_analytics(spark, root)), "tweet_count", "language")


def location_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-location report, ranked by summed followers."""
    return lb.ranked(rep.location_stats(_analytics(spark, root)), "total_followers", "location")


def hashtag_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-first-hashtag report, ranked by usage."""
    return lb.ranked(rep.hashtag_stats(_processed(spark, root)), "usage_count", "hashtags")


def analysis_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct screen names and languages (null not counted), mean and maximum engagement."""
    return rep.analysis_metrics(_analytics(spark, root))


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """The five screen names with the most engagement."""
    return lb.top_k(rep.user_stats(_analytics(spark, root)), "total_engagement", "username", 5)


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    """The five locations with the most summed followers."""
    return lb.top_k(rep.location_stats(_analytics(spark, root)), "total_followers", "location", 5)


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used stored first hashtags."""
    return lb.top_k(rep.hashtag_stats(_processed(spark, root)), "usage_count", "hashtags", 10)


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    """The twenty languages with the most posts."""
    return lb.top_k(rep.language_stats(_analytics(spark, root)), "tweet_count", "language", 20)


# --- metrics ---------------------------------------------------------------------------


def table_storage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bytes per stored table, and their total."""
    return met.table_storage(parquet_store(spark, root).storage(list(BASE_TABLES)))


def metrics_report(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Counts, event-time extents and arrival rates for all history and the last hour."""
    return met.mode_throughput(_analytics(spark, root), as_of)


def metrics_job(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """The whole metrics report: modes, storage per table, and overall analysis metrics."""
    return {
        "modes": metrics_report(spark, root, as_of),
        "storage": table_storage(spark, root),
        "analysis": analysis_metrics(spark, root),
    }


def history_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: stored raw posts, and distinct users, languages and locations (null counted)."""
    return combine_one_row(rep.tweet_total(_raw(spark, root)), rep.dimension_totals(_analytics(spark, root)))


def combine_one_row(*rows: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side, without a join."""
    names = [c for r in rows for c in r.columns]
    padded = [
        r.select(*[(F.col(c) if c in r.columns else F.lit(None)).alias(c) for c in names]) for r in rows
    ]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    dtypes = {c: t for r in rows for c, t in r.dtypes}
    return union.agg(*[F.max(c).cast(dtypes[c]).alias(c) for c in names])


def tweet_total(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw posts: ``total_tweets``."""
    return rep.tweet_total(_raw(spark, root))


def dimension_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usernames, languages and locations over stored analytics, null counted."""
    return rep.dimension_totals(_analytics(spark, root))


def mode_extents(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Post counts and event-time extents for all history (``batch``) and the last hour (``streaming``)."""
    return met.mode_extents(_analytics(spark, root), as_of)
