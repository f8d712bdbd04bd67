"""Reports over post time and arrival time.

Post times are parsed from their text with :func:`plover.functions.event_time`; hours,
days and weekdays are computed from epoch seconds, so they are UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions import event_time, utc_date, utc_hour_of_day, utc_hour_start, utc_minute_start, utc_weekday
from plover.operators.sequences import prefix_sums


def _timed(analytics: DataFrame) -> DataFrame:
    return analytics.withColumn("event_time", event_time("timestamp")).where(F.col("event_time").isNotNull())


def hourly_tweet_volume(analytics: DataFrame) -> DataFrame:
    """Per UTC hour of post time: posts, distinct non-null usernames, total engagement."""
    return (
        _timed(analytics)
        .groupBy(utc_hour_start("event_time").alias("hour_start"))
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("username").alias("users"),
            F.sum(F.col("engagement").cast("bigint")).alias("total_engagement"),
        )
    )


def daily_language_engagement(analytics: DataFrame) -> DataFrame:
    """Per UTC day and language: posts, total engagement, and the language's share of the day.

    The share divides by the day's total over the already aggregated (day, language) rows,
    so the window sees one row per language, not the posts.
    """
    per = (
        _timed(analytics)
        .groupBy(utc_date("event_time").alias("day"), "language")
        .agg(F.count("*").alias("posts"), F.sum(F.col("engagement").cast("bigint")).alias("total_engagement"))
    )
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("posts") / day_total)


def hour_of_week_activity(analytics: DataFrame) -> DataFrame:
    """Posts and mean engagement by UTC weekday (``Mon``..``Sun``) and hour of post time."""
    return (
        _timed(analytics)
        .groupBy(utc_weekday("event_time").alias("weekday"), utc_hour_of_day("event_time").alias("hour"))
        .agg(F.count("*").alias("posts"), F.avg("engagement").alias("avg_engagement"))
    )


def new_users_per_day(raw: DataFrame) -> DataFrame:
    """Per UTC day, accounts whose earliest stored post falls on it."""
    first = (
        raw.withColumn("event_time", event_time("created_at"))
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_time"))
    )
    return first.groupBy(utc_date("first_time").alias("first_day")).agg(F.count("*").alias("new_users"))


def retention_by_first_day(posts: DataFrame, later: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per UTC day of accounts' first posts: how many accounts, and the share that posted again so many days later.

    A share is null where that later day comes after the last day with any post. An account's days are gathered
    map-side as a set, which holds at most the days there are.
    """
    day = F.unix_date(utc_date(event_time("created_at")))
    days = posts.select("user_id", day.alias("day")).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    accounts = days.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    accounts = accounts.select("days", F.array_min("days").alias("first"), F.array_max("days").alias("last"))
    again = [F.avg(F.array_contains("days", F.col("first") + n).cast("double")).alias(f"day_{n}") for n in later]
    cohorts = accounts.groupBy("first").agg(F.count("*").alias("accounts"), F.max("last").alias("last"), *again)
    last = F.max("last").over(Window.partitionBy())  # over one row a day
    shares = [F.when(F.col("first") + n <= last, F.col(f"day_{n}")).alias(f"day_{n}") for n in later]
    return cohorts.select(F.date_from_unix_date("first").alias("first_day"), "accounts", *shares)


def user_running_totals(analytics: DataFrame) -> DataFrame:
    """For each timed analytics row: its account's cumulative posts and engagement so far.

    Rows are ordered by post time, then id, within each account. The running sums use
    :func:`plover.operators.sequences.prefix_sums`, so a very active account is spread over
    many tasks.
    """
    rows = _timed(analytics).where(F.col("user_id").isNotNull()).select("id", "user_id", "event_time", "engagement")
    out = prefix_sums(
        rows,
        group=["user_id"],
        order=["event_time", "id"],
        sums={"running_posts": F.lit(1).cast("bigint"), "running_engagement": F.col("engagement").cast("bigint")},
    )
    return out.select("id", "user_id", "event_time", "engagement", "running_posts", "running_engagement")


def arrival_rate_per_minute(messages: DataFrame) -> DataFrame:
    """Messages and value bytes per topic and UTC minute of arrival; a null value counts 0 bytes."""
    return messages.groupBy("topic", utc_minute_start("timestamp").alias("minute_start")).agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.coalesce(F.length("value"), F.lit(0)).cast("bigint")), F.lit(0)).alias("value_bytes"),
    )
