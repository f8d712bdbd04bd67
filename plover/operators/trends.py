"""Trends and account-level rates over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions import event_time, utc_hour_start
from plover.functions.columns import SECONDS_PER_HOUR
from plover.operators.sequences import null_safe_join


def hashtag_hourly_growth(processed: DataFrame) -> DataFrame:
    """Per stored first hashtag and UTC hour of post time: posts, posts in the hour before, change.

    The hour before is joined on (hashtag, hour - 1h) between two aggregates, so no task
    ever sorts a hashtag's history; an hour with no posts before it compares with 0.
    """
    hourly = (
        processed.withColumn("_t", event_time("timestamp"))
        .where(F.col("_t").isNotNull())
        .groupBy("hashtags", utc_hour_start("_t").alias("hour_start"))
        .agg(F.count("*").alias("posts"))
    )
    earlier = hourly.select(
        "hashtags",
        (F.col("hour_start") + F.expr(f"INTERVAL {SECONDS_PER_HOUR} SECONDS")).alias("hour_start"),
        F.col("posts").alias("previous_posts"),
    )
    joined = null_safe_join(hourly, earlier, ["hashtags", "hour_start"])
    return joined.select(
        "hashtags",
        "hour_start",
        "posts",
        F.coalesce("previous_posts", F.lit(0)).cast("bigint").alias("previous_posts"),
        (F.col("posts") - F.coalesce("previous_posts", F.lit(0))).cast("bigint").alias("change"),
    )


def engagement_rate_by_user(analytics: DataFrame) -> DataFrame:
    """Per account id: posts, total engagement, and engagement per follower.

    ``engagement_per_follower`` divides the engagement by the followers summed over the
    same rows (rows where both are known), so an account's reach counts once per post;
    null when those followers sum to zero or nothing is known.
    """
    known = F.col("engagement").isNotNull() & F.col("followers").isNotNull()
    per = analytics.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.sum(F.col("engagement").cast("bigint")).alias("total_engagement"),
        F.sum(F.when(known, F.col("engagement").cast("bigint"))).alias("_e"),
        F.sum(F.when(known, F.col("followers").cast("bigint"))).alias("_f"),
    )
    rate = F.when(F.col("_f") > 0, F.col("_e").cast("double") / F.col("_f"))
    return per.select("user_id", "posts", "total_engagement", rate.alias("engagement_per_follower"))


def shared_texts(raw: DataFrame) -> DataFrame:
    """Post texts sent by two or more account ids: the accounts, the posts, first and last time.

    One grouped aggregate on the exact text; a text sent a very large number of times is
    combined map-side like any other group.
    """
    rows = raw.where(F.col("text").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        "_t", event_time("created_at")
    )
    per = rows.groupBy("text").agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count("*").alias("posts"),
        F.min("_t").alias("first_time"),
        F.max("_t").alias("last_time"),
    )
    return per.where(F.col("accounts") >= 2)


def follower_count_changes(analytics: DataFrame) -> DataFrame:
    """Accounts whose follower count moves between consecutive timed posts.

    Per account id, over rows with known followers and a valid post time, ordered by post
    time then id: ``posts``, ``changes`` (consecutive pairs whose counts differ),
    ``max_jump`` (largest absolute difference), and the first and last follower counts. The
    previous row is found with :func:`plover.operators.sequences.previous_values`, so a very
    active account is spread over many tasks.
    """
    from plover.operators.sequences import previous_values

    rows = (
        analytics.withColumn("_t", event_time("timestamp"))
        .where(F.col("user_id").isNotNull() & F.col("followers").isNotNull() & F.col("_t").isNotNull())
        .select("id", "user_id", "_t", "followers")
    )
    paired = previous_values(rows, ["user_id"], ["_t", "id"], {"_prev": "followers"})
    diff = (F.col("followers").cast("bigint") - F.col("_prev").cast("bigint"))
    order = F.struct("_t", "id")
    per = paired.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("_prev").isNotNull() & (diff != 0)).alias("changes"),
        F.max(F.abs(diff)).alias("max_jump"),
        F.min_by("followers", order).alias("first_followers"),
        F.max_by("followers", order).alias("last_followers"),
    )
    return per.where(F.col("changes") > 0)
