"""Stream the three topics into their stored tables, replay-safe.

One streaming query per topic reads from the earliest offset and hands each micro-batch to
:class:`BatchIngest`, which

1. decodes the messages and writes the ones that cannot be stored aside with a reason,
2. keeps the first message per record key (post id, or the message key for analytics),
3. drops keys that are already stored,
4. appends the rest as the rows of this batch, and
5. computes the per-batch reports over exactly those rows, stored with the batch id.

Every write of batch ``n`` replaces batch ``n``'s own earlier attempt, and the stored-key
check ignores batch ``n``, so a micro-batch that is replayed after a crash rebuilds the
same rows and reports. A database can't replace a batch: there the accepted rows are first
written to files, once per batch, and a replay adds what the tables lack. Any error fails the batch (and the query), so it is replayed
instead of being lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.operators import decode as dec
from plover.operators import reports as rep
from plover.operators.dedup import first_per_key, not_stored
from plover.operators.erasure import without_erased
from plover.schemas import ANALYTICS, ARCHIVE, ERASED, PROCESSED, RAW, SHAPES, Shape
from plover.sources.messages import Transport
from plover.sources.store import ParquetStore, TableStore, path_exists

# Per-batch reports of each shape, by the table they are stored in.
BATCH_REPORTS = {
    RAW.name: {},
    PROCESSED.name: {
        "batch_user_counts": rep.batch_user_counts,
        "batch_avg_metrics": rep.batch_avg_metrics,
        "batch_hashtag_counts": rep.batch_hashtag_counts,
    },
    ANALYTICS.name: {
        "batch_language_engagement": rep.batch_language_engagement,
        "batch_top_locations": rep.batch_top_locations,
        "batch_top_users": rep.batch_top_users,
    },
}

# Batches with at most this many new keys broadcast their keys to the stored-key scan.
DEFAULT_BROADCAST_KEYS = 2_000_000


def accepted(decoded: DataFrame, shape: Shape) -> DataFrame:
    """Valid messages, first per record key in arrival order, as table rows with their position.

    Output: ``source_key`` (the message key, for analytics), the shape's columns, and the
    winning message's ``arrived_at, partition, offset``.
    """
    valid = dec.valid(decoded).withColumnRenamed("key", "source_key")
    cols = ["source_key", *shape.names, "arrived_at", "partition", "offset"]
    return first_per_key(valid.select(*cols), shape.dedup_key)


def new_rows(
    winners: DataFrame,
    stored: DataFrame,
    shape: Shape,
    broadcast_keys: int | None = None,
    key_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Winners whose key is not stored yet.

    ``key_range`` (the least and greatest key of the batch) limits the stored scan: the
    range filter reaches the Parquet reader, whose file and row-group statistics skip the
    stored data holding no key in that range. When the batch's key count is known to be
    small, the stored key column is semi-joined against the broadcast batch keys: the
    stored side is then scanned map-side with no shuffle, and only the few stored keys that
    recur reach the anti join.
    """
    key = shape.dedup_key
    if key_range is not None:
        lo, hi = key_range
        stored = stored.where((F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi)))
    if broadcast_keys is not None:
        batch_keys = F.broadcast(winners.select(key))
        stored = stored.select(key).where(F.col(key).isNotNull()).join(batch_keys, key, "left_semi")
    return not_stored(winners, stored, key)


def append_unique(decoded: DataFrame, store: TableStore, shape: Shape, batch_id: int, table: str | None = None) -> None:
    """Append one micro-batch of decoded messages to its table, keeping keys unique.

    The first valid message per key wins and keys already stored (in any other batch) are
    skipped; writing the same batch again replaces it. This is the storing step of
    :class:`BatchIngest` without its rejects and reports.
    """
    BatchIngest(store, shape, reports={}, table=table)._store(decoded, batch_id)


def assign_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Give rows dense ids ``first_id, first_id + 1, ...`` without moving them to one task.

    ``monotonically_increasing_id`` puts the partition index in the upper 31 bits and the
    row's position within its partition in the lower 33. A count per partition (one small
    row per partition) gives each partition its first id; ``rows`` should be persisted so
    both passes see the same partitioning.
    """
    spark = rows.sparkSession
    tagged = rows.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = sorted(tagged.groupBy("_pid").agg(F.count("*").alias("_n")).collect(), key=lambda r: r["_pid"])
    offsets, running = [], first_id
    for r in counts:
        offsets.append((r["_pid"], running))
        running += r["_n"]
    base = spark.createDataFrame(offsets, "_pid int, _base bigint")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(base), "_pid").withColumn("id", F.col("_base") + within)
    return numbered.drop("_pid", "_mid", "_base")


@dataclass
class BatchIngest:
    """The ``foreachBatch`` handler for one topic."""

    store: TableStore
    shape: Shape
    broadcast_keys: int = DEFAULT_BROADCAST_KEYS
    report_store: TableStore | None = None
    reports: dict | None = None
    table: str | None = None  # table the accepted rows go to; the shape's own by default

    def __post_init__(self):
        if self.reports is None:
            self.reports = BATCH_REPORTS[self.shape.name]
        if self.table is None:
            self.table = self.shape.table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        shape, store = self.shape, self.store
        decoded = dec.decode_messages(batch, shape).persist()
        try:
            self._write_rejects(decoded, batch_id)
            rows = self._store(decoded, batch_id)
            if self.reports:
                # Report on exactly the rows this batch stored.
                written = store.read_batch(self.table, batch_id) if isinstance(store, ParquetStore) else rows
                self._write_reports(written, batch_id)
        finally:
            decoded.unpersist()

    def _store(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's new rows; returns them for the reports."""
        shape, store = self.shape, self.store
        if isinstance(store, ParquetStore):
            return self._accept(decoded, batch_id, lambda rows: store.append(rows, self.table, batch_id))
        path = f"{store.accepted_location(self.table)}/batch_id={batch_id}"
        if not path_exists(store.spark, f"{path}/_SUCCESS"):
            self._accept(decoded, batch_id, lambda rows: rows.write.mode("overwrite").parquet(path))
        rows = store.spark.read.parquet(path)
        store.append(not_stored(rows, store.read(self.table), shape.dedup_key), self.table, batch_id)
        return rows

    def _accept(self, decoded: DataFrame, batch_id: int, write: Callable[[DataFrame], None]) -> DataFrame:
        """Find the batch's rows whose keys aren't stored yet, and write them."""
        shape, store = self.shape, self.store
        # The batch's message count bounds its key count, so it decides the broadcast; the
        # least and greatest valid key bound the part of the stored keys worth reading.
        key = "key" if shape.post_id is None else shape.post_id
        stats = dec.valid(decoded).agg(F.count("*"), F.min(key), F.max(key)).collect()[0]
        n_messages, lo, hi = stats[0], stats[1], stats[2]
        winners = accepted(decoded, shape)
        stored = store.read_before(self.table, batch_id)
        if self.table == shape.table:
            posts = [store.read(t).select(RAW.post_id) for t in (RAW.table, ARCHIVE) if store.exists(t)]
            if store.exists(ERASED):
                winners = without_erased(winners, store.read(ERASED), shape, reduce(DataFrame.unionByName, posts))
            if shape is RAW and len(posts) == 2:  # archived posts still are stored posts
                stored = stored.select(RAW.post_id).unionByName(posts[1])
        bounded = n_messages <= self.broadcast_keys
        key_range = (lo, hi) if lo is not None else ("", "")
        fresh = new_rows(winners, stored, shape, n_messages if bounded else None, key_range)
        numbered = shape is ANALYTICS  # ids are numbered in two passes over the same partitions
        if numbered:
            fresh = fresh.persist()
        try:
            rows = self._table_rows(fresh, batch_id)
            write(rows)
        finally:
            if numbered:
                fresh.unpersist()
        return rows

    def _table_rows(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        shape = self.shape
        if shape is not ANALYTICS:
            return fresh.select(*shape.names)
        top = self.store.max_id(self.table, exclude_batch=batch_id)
        with_ids = assign_ids(fresh, (top or 0) + 1)
        return with_ids.select("id", "source_key", *shape.names)

    def _write_rejects(self, decoded: DataFrame, batch_id: int) -> None:
        bad = dec.rejects(decoded).select("topic", "partition", "offset", "arrived_at", "key", "reason")
        path = f"{self.store.rejects_location(self.table)}/batch_id={batch_id}"
        bad.write.mode("overwrite").parquet(path)

    def _write_reports(self, fresh: DataFrame, batch_id: int) -> None:
        target = self.report_store or self.store
        for name, report in self.reports.items():
            rows = report(fresh).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
            write = target.append if isinstance(target, ParquetStore) else target.append_missing
            write(rows, name, batch_id)


def start_ingest(
    spark: SparkSession,
    transport: Transport,
    store: TableStore,
    shape: Shape,
    available_now: bool = True,
    processing_time: str | None = None,
    handler: BatchIngest | None = None,
) -> StreamingQuery:
    """Start the append-only ingest of one topic; its checkpoint is kept with the table."""
    handler = handler or BatchIngest(store, shape)
    store.create_if_absent(handler.table, shape.table_schema)
    writer = (
        transport.read_stream(spark, shape.topic)
        .writeStream.queryName(f"ingest_{handler.table}")
        .option("checkpointLocation", store.checkpoint_location(handler.table, "ingest"))
        .foreachBatch(handler)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait for every query to end; if any fails, stop the others and raise its error.

    Each query is waited on by itself, so a failure of an unrelated query in the same
    session is neither raised here nor hidden.
    """
    try:
        pending = list(queries)
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds):
                    pending.remove(q)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_ingest(
    spark: SparkSession, transport: Transport, store: TableStore, available_now: bool = True
) -> DataFrame:
    """Run the three topic ingests together and report, per table, what was stored and rejected.

    Missing tables are created first, as the stream job always did on start.

    ``table_name, rows_before, rows_accepted, rows_rejected, rows_after``. Rows before are
    counted before the queries start; rejected messages are those the run's batches set
    aside, each batch counted once however often it was replayed.
    """
    for s in SHAPES:
        store.create_if_absent(s.table, s.table_schema)
    before = {s.table: store.read(s.table).count() for s in SHAPES}
    rejected_before = {s.table: count_rejects(spark, store, s) for s in SHAPES}
    queries = [start_ingest(spark, transport, store, s, available_now=available_now) for s in SHAPES]
    await_all(spark, queries)
    rows = []
    for s in SHAPES:
        after = store.read(s.table).count()
        rejected = count_rejects(spark, store, s) - rejected_before[s.table]
        rows.append((s.table, before[s.table], after - before[s.table], rejected, after))
    schema = "table_name string, rows_before bigint, rows_accepted bigint, rows_rejected bigint, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def count_rejects(spark: SparkSession, store: TableStore, shape: Shape) -> int:
    path = store.rejects_location(shape.table)
    if not path_exists(spark, path):
        return 0
    return spark.read.parquet(path).count()
