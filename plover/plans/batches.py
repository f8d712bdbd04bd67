"""Per-micro-batch reports for a stream cut into one micro-batch per arrival hour.

The rows of a batch are those the ingest accepts in it: valid messages, first per record
key in arrival order, whose key is not stored before the run; each accepted row belongs
to the batch (UTC hour) of its winning message. Computing this in one batch job gives
exactly the reports a stream with hourly micro-batches stores, and lets them be
recomputed for any period without replaying the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.functions import utc_hour_start
from plover.operators import reports as rep
from plover.operators.decode import ARRIVED_AT, decode_messages
from plover.plans.catalog import parquet_store
from plover.schemas import ANALYTICS, PROCESSED, Shape
from plover.streaming.ingest import accepted, new_rows

BATCH = ("batch_start",)


def hourly_batch_rows(messages: DataFrame, stored: DataFrame | None, shape: Shape) -> DataFrame:
    """Accepted rows of a topic with the ``batch_start`` hour of their winning message."""
    winners = accepted(decode_messages(messages, shape), shape)
    if stored is not None:
        winners = new_rows(winners, stored, shape)
    return winners.withColumn("batch_start", utc_hour_start(ARRIVED_AT))


def _processed_batches(spark: SparkSession, root: str) -> DataFrame:
    store = parquet_store(spark, root)
    return hourly_batch_rows(store.read("messages"), store.read(PROCESSED.table), PROCESSED)


def _analytics_batches(spark: SparkSession, root: str) -> DataFrame:
    # Stored analytics rows carry no message key, so they block nothing.
    return hourly_batch_rows(parquet_store(spark, root).read("messages"), None, ANALYTICS)


def batch_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-hour batch and screen name, the posts the ingest newly stores."""
    return rep.batch_user_counts(_processed_batches(spark, root), BATCH)


def batch_avg_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-hour batch, mean retweets and likes of the newly stored posts."""
    return rep.batch_avg_metrics(_processed_batches(spark, root), BATCH)


def batch_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-hour batch and first hashtag, the newly stored posts."""
    return rep.batch_hashtag_counts(_processed_batches(spark, root), BATCH)


def batch_language_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-hour batch and language, mean and total engagement of new rows."""
    return rep.batch_language_engagement(_analytics_batches(spark, root), BATCH)


def batch_top_locations(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-hour batch and location, summed followers of new rows."""
    return rep.batch_top_locations(_analytics_batches(spark, root), BATCH)


def batch_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival-hour batch and screen name, total engagement of new rows."""
    return rep.batch_top_users(_analytics_batches(spark, root), BATCH)
