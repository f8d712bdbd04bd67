"""Analysis jobs over a folder of stored tables, input documents and the message log.

Each function takes the session and the folder holding the Parquet tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import distribution, hashtags, keywords, mentions, profiles, quality, timeline
from plover.plans.catalog import parquet_store, stored_columns
from plover.schemas import ANALYTICS, ARCHIVE, PROCESSED, RAW


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = parquet_store(spark, root).read(name)
    return stored_columns(df, name) if name in (RAW.table, PROCESSED.table, ANALYTICS.table) else df


def _analytics(spark, root):
    return _table(spark, root, ANALYTICS.table)


def _raw(spark, root):
    return _table(spark, root, RAW.table)


def _tweets(spark, root):
    return _table(spark, root, "tweets")


def _messages(spark, root):
    return _table(spark, root, "messages")


# --- data quality ----------------------------------------------------------------------


def store_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Post ids stored in only one of raw_tweets and processed_tweets: traces of a batch lost in one table."""
    return quality.store_coverage_gaps(_raw(spark, root), _table(spark, root, PROCESSED.table))


def analytics_replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of analytics rows equal in all but id, as replayed ingestion leaves them."""
    return quality.analytics_replay_duplicates(_analytics(spark, root))


def screen_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Screen names shared by several account ids, whose per-name reports merge accounts."""
    return quality.screen_name_collisions(_raw(spark, root))


def tweet_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Post ids repeated in the input files, with the number of different versions."""
    return quality.tweet_file_duplicates(_tweets(spark, root))


def message_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Message keys sent more than once per topic: retries, reruns and corrected resends."""
    return quality.message_key_repeats(_messages(spark, root))


def time_text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table by how their post time text parses (utc, offset, invalid, null)."""
    return quality.time_text_quality(
        {
            "tweets": (_tweets(spark, root), "created_at"),
            RAW.table: (_raw(spark, root), "created_at"),
            PROCESSED.table: (_table(spark, root, PROCESSED.table), "timestamp"),
            ANALYTICS.table: (_analytics(spark, root), "timestamp"),
        }
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, messages arriving over an hour after their post time, and the worst delay."""
    return quality.late_arrivals(_messages(spark, root))


# --- time ------------------------------------------------------------------------------


def hourly_tweet_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts, distinct screen names and engagement per UTC hour of post time."""
    return timeline.hourly_tweet_volume(_analytics(spark, root))


def daily_language_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Posts, engagement and share of the day's posts per UTC day and language."""
    return timeline.daily_language_engagement(_analytics(spark, root))


def hour_of_week_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean engagement by UTC weekday and hour of post time."""
    return timeline.hour_of_week_activity(_analytics(spark, root))


def new_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per UTC day of their first stored post."""
    return timeline.new_users_per_day(_raw(spark, root))


def retention_by_first_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's new accounts that post again 1, 7 and 28 days later, over stored and archived posts."""
    store, columns = parquet_store(spark, root), ("user_id", "created_at")
    return timeline.retention_by_first_day(store.read(RAW.table).select(*columns).unionByName(store.read(ARCHIVE).select(*columns)))


def user_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each timed analytics row with its account's cumulative posts and engagement so far."""
    return timeline.user_running_totals(_analytics(spark, root))


def arrival_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and value bytes per topic and minute of arrival: the real arrival rate."""
    return timeline.arrival_rate_per_minute(_messages(spark, root))


# --- tags and mentions -----------------------------------------------------------------


def all_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and documents per tag over every tag of the input documents."""
    return hashtags.all_hashtag_counts(_tweets(spark, root))


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Posts per pair of distinct tags found together in one document."""
    return hashtags.hashtag_pairs(_tweets(spark, root))


def hashtag_cooccurrence_components(spark: SparkSession, root: str) -> DataFrame:
    """Each tag with the cluster of tags it is linked to through shared documents."""
    return hashtags.hashtag_cooccurrence_components(spark, _tweets(spark, root))


def language_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean engagement per stored language and first hashtag."""
    return hashtags.language_hashtag_counts(_raw(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent tags, estimated in one pass with a frequent-items sketch."""
    return hashtags.approx_top_hashtags(_tweets(spark, root))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and posts per mentioned screen name in the stored texts."""
    return mentions.mention_counts(_raw(spark, root))


def mention_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Mention-graph PageRank with ranks 1..N by score descending, ties by name."""
    nodes, edges = mentions.mention_graph(_raw(spark, root))
    scores = mentions.page_rank(nodes, edges)
    return dense_rank_order(scores, [F.col("score").desc(), F.col("name").asc()], "rank").select("name", "score", "rank")


def dense_rank_order(df: DataFrame, order: list, rank_col: str) -> DataFrame:
    """Number rows 1..N in a total ``order`` without a single-task window.

    ``orderBy`` range-partitions and sorts the rows; each partition's first number comes
    from a count per partition (one small row per partition).
    """
    from plover.streaming.ingest import assign_ids

    ordered = df.orderBy(*order).persist()
    return assign_ids(ordered, 1).withColumnRenamed("id", rank_col)


# --- distributions and accounts ---------------------------------------------------------


def engagement_percentiles_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of engagement per language."""
    return distribution.engagement_percentiles_by_language(_analytics(spark, root))


def approx_engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The same percentiles estimated with Spark's mergeable quantile summaries."""
    return distribution.approx_engagement_quantiles(_analytics(spark, root))


def engagement_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows and engagement per decade bucket of engagement."""
    return distribution.engagement_histogram(_analytics(spark, root))


def follower_tier_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Rows, accounts and mean engagement per follower tier."""
    return distribution.follower_tier_engagement(_analytics(spark, root))


def engagement_followers_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of engagement on ln(1 + followers) per language, with r squared."""
    return distribution.engagement_followers_fit(_analytics(spark, root))


def approx_distinct_users_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimated count of distinct screen names per language."""
    return distribution.approx_distinct_users_by_language(_analytics(spark, root))


def approx_dimension_totals(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct screen names, languages and locations."""
    return distribution.approx_dimension_totals(_analytics(spark, root))


def user_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per account id, its latest profile in the input documents and when it was seen."""
    return profiles.user_latest_profile(_tweets(spark, root))


def distinct_users_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts and rows per location text."""
    return profiles.distinct_users_per_location(_analytics(spark, root))


def top_tweets_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored posts with the most retweets plus likes."""
    return profiles.top_tweets_by_engagement(_raw(spark, root))


def top_users_per_language(spark: SparkSession, root: str) -> DataFrame:
    """The three screen names with the most engagement in each language."""
    return profiles.top_users_per_language(_analytics(spark, root))


# --- trends and rates -------------------------------------------------------------------


def hashtag_hourly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Posts per first hashtag and UTC hour, with the change from the hour before."""
    from plover.operators import trends

    return trends.hashtag_hourly_growth(_table(spark, root, PROCESSED.table))


def engagement_rate_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Posts, engagement and engagement per follower per account id."""
    from plover.operators import trends

    return trends.engagement_rate_by_user(_analytics(spark, root))


def shared_texts(spark: SparkSession, root: str) -> DataFrame:
    """Exact post texts sent by two or more accounts."""
    from plover.operators import trends

    return trends.shared_texts(_raw(spark, root))


def follower_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose follower count moves between consecutive posts."""
    from plover.operators import trends

    return trends.follower_count_changes(_analytics(spark, root))


def account_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an account's screen name, followers and location stayed the same."""
    return profiles.account_profile_history(_analytics(spark, root))


def language_keywords(spark: SparkSession, root: str) -> DataFrame:
    """How much more often each word stands in a language's posts than in all posts."""
    return keywords.language_keywords(_raw(spark, root))
