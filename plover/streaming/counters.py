"""Stored posts whose counters follow later messages.

The ingest keeps the first message of a post, so a message sent again with higher counters changes nothing. This
handler stores posts the same way, and then raises the counters of stored posts to the highest that any valid
message carries. Only batches that hold such a post are written anew. The highest of several values doesn't depend on
their order, so replays and repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.decode import valid
from plover.schemas import PROCESSED
from plover.sources.messages import Transport
from plover.sources.store import BATCH_COLUMN, ParquetStore
from plover.streaming.ingest import BatchIngest, await_all, start_ingest

COUNTERS = ("retweets", "likes")


class CounterIngest(BatchIngest):
    """Stores new posts of a batch, and raises the counters of all stored ones that it mentions."""

    def _store(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        rows = super()._store(decoded, batch_id)
        raise_counters(self.store, valid(decoded), self.broadcast_keys)
        return rows


def raise_counters(store: ParquetStore, messages: DataFrame, broadcast_keys: int) -> None:
    """Raise each stored post's counters to the highest of its own and the messages'; null only where none is known."""
    key = PROCESSED.post_id
    n, least, greatest = messages.agg(F.count("*"), F.min(key), F.max(key)).collect()[0]
    if not n:
        return
    highest = messages.groupBy(key).agg(*[F.max(c).alias(f"_{c}") for c in COUNTERS])
    highest = F.broadcast(highest) if n <= broadcast_keys else highest
    stored = store.read_batches(PROCESSED.table)
    higher = [F.coalesce(F.col(f"_{c}") > F.col(c), F.col(f"_{c}").isNotNull()) for c in COUNTERS]
    # The range of keys reaches the file reader, which skips what holds none of them.
    raised = stored.where(F.col(key).between(least, greatest)).join(highest, key).where(higher[0] | higher[1])
    labels = [r[0] for r in raised.select(BATCH_COLUMN).distinct().collect()]  # at most one for each batch of the table
    rows = stored.where(F.col(BATCH_COLUMN).isin(labels)).join(highest, key, "left")
    values = {c: F.greatest(F.col(c), F.col(f"_{c}")).alias(c) for c in COUNTERS}  # ignores nulls
    rows = rows.select(*[values.get(c, F.col(c)) for c in PROCESSED.names], BATCH_COLUMN)
    store.rewrite_batches({PROCESSED.table: (rows, labels)})


def follow_counters(spark: SparkSession, transport: Transport, store: ParquetStore, available_now: bool = True) -> DataFrame:
    """Ingest the topic of processed posts with counters that rise; returns the table."""
    handler = CounterIngest(store, PROCESSED)
    await_all(spark, [start_ingest(spark, transport, store, PROCESSED, available_now=available_now, handler=handler)])
    return store.read(PROCESSED.table)
