"""Per-account and per-post reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions import event_time, wide_engagement
from plover.operators.leaderboards import top_k, top_k_per_group
from plover.operators.sequences import previous_values


def _last(c: F.Column) -> list[F.Column]:
    """Sort keys putting null last under ascending order."""
    return [c.isNull(), c]


def user_latest_profile(tweets: DataFrame) -> DataFrame:
    """Per account id: the profile of its latest timed document, when it was seen, and posts.

    One grouped aggregate: ``min_by`` over a composite key picks the latest document
    (ties: largest numeric post id, then most followers, then smallest screen name, name
    and location by code point, nulls last), combined map-side like any aggregate.
    """
    docs = tweets.where(F.col("user").isNotNull() & F.col("user.id_str").isNotNull()).withColumn(
        "_t", event_time("created_at")
    ).where(F.col("_t").isNotNull())
    post_num = F.expr("try_cast(id_str AS DECIMAL(38, 0))")
    followers = F.col("user.followers_count")
    key = F.struct(
        (-F.unix_micros("_t")).alias("t"),
        *[k.alias(f"k{i}") for i, k in enumerate(_last(-post_num) + _last(-followers.cast("bigint")))],
        *[k.alias(f"s{i}") for i, k in enumerate(
            _last(F.col("user.screen_name")) + _last(F.col("user.name")) + _last(F.col("user.location"))
        )],
    )
    best = docs.groupBy(F.col("user.id_str").alias("user_id")).agg(
        F.min_by(F.col("user"), key).alias("u"), F.max("_t").alias("last_seen"), F.count("*").alias("posts")
    )
    return best.select(
        "user_id",
        F.col("u.screen_name").alias("screen_name"),
        F.col("u.name").alias("name"),
        F.col("u.followers_count").alias("followers_count"),
        F.col("u.location").alias("location"),
        "last_seen",
        "posts",
    )


def account_profile_history(analytics: DataFrame) -> DataFrame:
    """Per account id, the periods in which its screen name, followers and location stayed the same.

    Of rows with the same account and post time the one with the greatest id counts. A period starts
    where a profile differs from that of the post before, and lasts until the next one starts; the
    last has no end. Both neighbours come from range-partitioned slices, so an account with very many
    posts is spread over many tasks.
    """
    timed = analytics.select("user_id", event_time("timestamp").alias("valid_from"), "id", F.struct("username", "followers", "location").alias("profile"))
    timed = timed.where(F.col("user_id").isNotNull() & F.col("valid_from").isNotNull())
    seen = timed.groupBy("user_id", "valid_from").agg(F.max(F.struct("id", "profile")).getField("profile").alias("profile"))
    before = previous_values(seen, ["user_id"], ["valid_from"], {"_before": "profile"})
    starts = before.where(~F.col("profile").eqNullSafe(F.col("_before"))).drop("_before")
    backwards = starts.withColumn("_back", -F.unix_micros("valid_from"))
    periods = previous_values(backwards, ["user_id"], ["_back"], {"valid_to": "valid_from"})
    return periods.select("user_id", "valid_from", "valid_to", "profile.*")


def distinct_users_per_location(analytics: DataFrame) -> DataFrame:
    """Per location text: distinct non-null account ids, and all rows."""
    return analytics.groupBy("location").agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("rows"))


def top_tweets_by_engagement(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stored posts with the highest retweets plus likes (64-bit), ranked 1..k."""
    scored = raw.where(F.col("retweet_count").isNotNull() & F.col("favorite_count").isNotNull()).select(
        "id_str", "user_name", "hashtags", wide_engagement("retweet_count", "favorite_count").alias("engagement")
    )
    best = top_k(scored, "engagement", "id_str", k)
    order = Window.orderBy(F.col("engagement").desc(), F.col("id_str").asc_nulls_last())
    # The window sees only the k rows left after the bounded top-k.
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "id_str", "user_name", "hashtags", "engagement")


def top_users_per_language(analytics: DataFrame, k: int = 3) -> DataFrame:
    """Per language, the ``k`` screen names with the most total engagement, ranked 1..k.

    Spark pushes the per-group limit below the shuffle (a partial window group limit), so
    each task forwards at most ``k`` names per language.
    """
    per = analytics.groupBy("language", "username").agg(
        F.count("*").alias("posts"), F.sum(F.col("engagement").cast("bigint")).alias("total_engagement")
    )
    ranked = top_k_per_group(per, ["language"], "total_engagement", "username", k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "username", "posts", "total_engagement")
