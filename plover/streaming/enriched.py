"""Complete posts: the raw and analytics topics joined as streams.

A post and its analytics row may arrive in either order and any time apart, so neither side can be
dropped while it waits. Both topics feed one query. Each of its micro-batches stores the posts and the rows that
it accepts, joins the new ones of each side with all of the other side, and appends what fits together. A
replayed batch replaces its own rows in all three tables, so each post appears once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions import message_key
from plover.operators.decode import decode_messages, valid
from plover.schemas import ANALYTICS, RAW
from plover.sources.messages import Transport
from plover.sources.store import ParquetStore
from plover.streaming.ingest import DEFAULT_BROADCAST_KEYS, accepted, await_all, new_rows

ENRICHED = "enriched_posts"
# Accepted posts and analytics rows, each with the key that both sides share.
WAITING_POSTS, WAITING_ROWS = "enriched_posts_seen", "enriched_analytics_seen"
KEY = "source_key"

_ROW_COLUMNS = [f for f in ANALYTICS.value_schema.fields if f.name in ("followers", "location")]
SCHEMAS = {
    WAITING_POSTS: T.StructType([T.StructField(KEY, T.StringType()), *RAW.value_schema.fields]),
    WAITING_ROWS: T.StructType([T.StructField(KEY, T.StringType()), *_ROW_COLUMNS]),
    ENRICHED: T.StructType([*RAW.value_schema.fields, *_ROW_COLUMNS]),
}


@dataclass
class JoinTopics:
    """The ``foreachBatch`` handler for messages of both topics."""

    store: ParquetStore
    broadcast_keys: int = DEFAULT_BROADCAST_KEYS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The number of messages bounds that of new keys, and their least and greatest bound the stored ones worth reading.
        messages = batch.persist()
        try:
            n = messages.count()
            posts = self._store(messages, RAW, WAITING_POSTS, batch_id, n)
            rows = self._store(messages, ANALYTICS, WAITING_ROWS, batch_id, n)
            earlier_posts = self._partners(rows, WAITING_POSTS, batch_id, n)
            all_rows = self._partners(posts, WAITING_ROWS, batch_id, n).unionByName(rows)
            complete = posts.join(all_rows, KEY).unionByName(earlier_posts.join(rows, KEY))
            self.store.append(complete.select(*SCHEMAS[ENRICHED].names), ENRICHED, batch_id)
        finally:
            messages.unpersist()

    def _store(self, messages: DataFrame, shape, table: str, batch_id: int, n: int) -> DataFrame:
        """Store the batch's first acceptable message for each key that no other batch has; returns these rows."""
        decoded = decode_messages(messages, shape)
        key = shape.post_id or "key"
        least, greatest = valid(decoded).agg(F.min(key), F.max(key)).collect()[0]
        stored = self.store.read_before(table, batch_id)
        bounded = n if n <= self.broadcast_keys else None
        fresh = new_rows(accepted(decoded, shape), stored, shape, bounded, (least or "", greatest or ""))
        if shape is RAW:
            fresh = fresh.withColumn(KEY, message_key(ANALYTICS.key_prefix, F.col(RAW.post_id)))
        self.store.append(fresh.select(*SCHEMAS[table].names), table, batch_id)
        return self.store.read_batch(table, batch_id)

    def _partners(self, new: DataFrame, table: str, batch_id: int, n: int) -> DataFrame:
        """Rows of other batches that have a key of the new rows; their keys are broadcast if the batch is small."""
        least, greatest = new.agg(F.min(KEY), F.max(KEY)).collect()[0]
        stored = self.store.read_before(table, batch_id).where(F.col(KEY).between(least or "", greatest or ""))
        keys = new.select(KEY)
        return stored.join(F.broadcast(keys) if n <= self.broadcast_keys else keys, KEY, "left_semi")


def join_topics(spark: SparkSession, transport: Transport, store: ParquetStore, available_now: bool = True) -> DataFrame:
    """Follow both topics and return the complete posts: all columns of the post, and its author's followers and location.

    The first acceptable message for each post id and each analytics key counts. Posts and rows without a partner wait.
    """
    store.schemas.update(SCHEMAS)
    for table, schema in SCHEMAS.items():
        store.create_if_absent(table, schema)
    messages = transport.read_stream(spark, RAW.topic).unionByName(transport.read_stream(spark, ANALYTICS.topic))
    writer = messages.writeStream.queryName(ENRICHED).option("checkpointLocation", store.checkpoint_location(ENRICHED, "join"))
    writer = writer.foreachBatch(JoinTopics(store))
    await_all(spark, [(writer.trigger(availableNow=True) if available_now else writer).start()])
    return store.read(ENRICHED)
