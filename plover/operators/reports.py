"""Engagement reports over stored history and over single micro-batches.

Every report is one ``groupBy().agg()`` (or one global ``agg``), so Spark plans a partial
aggregate before the shuffle and a final one after it. Hot groups such as ``NoHashtag`` or
a very active account are combined map-side and cost no more than other groups.
Sums are 64-bit, averages skip nulls, and groups compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum64(c: str) -> F.Column:
    return F.sum(F.col(c).cast("bigint"))


# --- history reports -------------------------------------------------------------------


def tweet_total(raw: DataFrame) -> DataFrame:
    """Stored raw posts → ``total_tweets``."""
    return raw.agg(F.count("*").alias("total_tweets"))


def dimension_totals(analytics: DataFrame) -> DataFrame:
    """Distinct usernames, languages and locations, a null counting as one more value.

    Wrapping each value in a struct keeps null as a countable value; the three distinct
    counts share one scan.
    """
    return analytics.agg(
        F.count_distinct(F.struct("username")).alias("total_users"),
        F.count_distinct(F.struct("language")).alias("total_languages"),
        F.count_distinct(F.struct("location")).alias("total_locations"),
    )


def user_stats(analytics: DataFrame) -> DataFrame:
    """Per screen name: rows, followers summed per row, mean followers, total engagement."""
    return analytics.groupBy("username").agg(
        F.count("*").alias("tweet_count"),
        _sum64("followers").alias("total_followers"),
        F.avg("followers").alias("avg_followers"),
        _sum64("engagement").alias("total_engagement"),
    )


def engagement_stats(processed: DataFrame) -> DataFrame:
    """One row: mean and maximum retweets and likes."""
    return processed.agg(
        F.avg("retweets").alias("avg_retweets"),
        F.max("retweets").alias("max_retweets"),
        F.avg("likes").alias("avg_likes"),
        F.max("likes").alias("max_likes"),
    )


def language_stats(analytics: DataFrame) -> DataFrame:
    """Per language code: rows, mean and total engagement."""
    return analytics.groupBy("language").agg(
        F.count("*").alias("tweet_count"),
        F.avg("engagement").alias("avg_engagement"),
        _sum64("engagement").alias("total_engagement"),
    )


def location_stats(analytics: DataFrame) -> DataFrame:
    """Per location text: rows (named ``user_count``), followers summed per row, mean engagement."""
    return analytics.groupBy("location").agg(
        F.count("*").alias("user_count"),
        _sum64("followers").alias("total_followers"),
        F.avg("engagement").alias("avg_engagement"),
    )


def hashtag_stats(processed: DataFrame) -> DataFrame:
    """Per stored first hashtag: rows, mean retweets and likes."""
    return processed.groupBy("hashtags").agg(
        F.count("*").alias("usage_count"),
        F.avg("retweets").alias("avg_retweets"),
        F.avg("likes").alias("avg_likes"),
    )


def analysis_metrics(analytics: DataFrame) -> DataFrame:
    """One row: distinct non-null usernames and languages, mean and maximum engagement."""
    return analytics.agg(
        F.count_distinct("username").alias("unique_users"),
        F.count_distinct("language").alias("unique_languages"),
        F.avg("engagement").alias("avg_engagement"),
        F.max("engagement").alias("max_engagement"),
    )


# --- micro-batch reports ---------------------------------------------------------------
# The same aggregates applied to the rows one micro-batch newly stored. ``by`` adds leading
# grouping columns, such as the batch a row belongs to.


def batch_user_counts(processed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return processed.groupBy(*by, "user").agg(F.count("*").alias("tweet_count"))


def batch_avg_metrics(processed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return processed.groupBy(*by).agg(F.avg("retweets").alias("avg_retweets"), F.avg("likes").alias("avg_likes"))


def batch_hashtag_counts(processed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return processed.groupBy(*by, "hashtags").agg(F.count("*").alias("count"))


def batch_language_engagement(analytics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return analytics.groupBy(*by, "language").agg(
        F.avg("engagement").alias("avg_engagement"), _sum64("engagement").alias("total_engagement")
    )


def batch_top_locations(analytics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return analytics.groupBy(*by, "location").agg(_sum64("followers").alias("total_followers"))


def batch_top_users(analytics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return analytics.groupBy(*by, "username").agg(_sum64("engagement").alias("total_engagement"))
