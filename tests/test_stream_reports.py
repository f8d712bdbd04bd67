"""Stream reports over several micro-batches equal the same report over all accepted rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from plover.operators.decode import decode_messages
from plover.plans import batches, summaries
from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.schemas import PROCESSED
from plover.sources.messages import FileTransport
from plover.sources.store import ParquetStore
from plover.streaming import ingest


def message_log(spark, root, scratch, topic, chunks=3):
    """The messages of one topic as a file log written in arrival-time slices."""
    log = FileTransport(f"{scratch}/log", max_files_per_trigger=1)
    msgs = parquet_store(spark, root).read("messages").where(F.col("topic") == topic)
    probs = F.array(*[F.lit(i / chunks) for i in range(1, chunks)])
    bounds = msgs.select(F.percentile_approx(F.unix_micros("timestamp"), probs)).collect()[0][0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = msgs
        if lo is not None:
            part = part.where(F.unix_micros("timestamp") > lo)
        if hi is not None:
            part = part.where(F.unix_micros("timestamp") <= hi)
        log.append_log(part.coalesce(1))
    return log, msgs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def accepted_rows(msgs, shape):
    return ingest.accepted(decode_messages(msgs, shape), shape)


def test_hourly_batch_reports_add_up_to_the_stream(spark, root, scratch):
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    store.append(parquet_store(spark, root).read(PROCESSED.table), PROCESSED.table)
    log, _ = message_log(spark, root, scratch, PROCESSED.topic)
    ingest.await_all(spark, [ingest.start_ingest(spark, log, store, PROCESSED)])
    per_batch = store.read("batch_user_counts").groupBy("user").agg(F.sum("tweet_count").alias("n"))
    hourly = batches.batch_user_counts(spark, root).groupBy("user").agg(F.sum("tweet_count").alias("n"))
    assert_same_rows(per_batch.collect(), hourly.collect())
    stored_before = parquet_store(spark, root).read(PROCESSED.table).count()
    assert store.read(PROCESSED.table).count() - stored_before == hourly.agg(F.sum("n")).collect()[0][0]


@pytest.mark.parametrize("summary", [summaries.USER, summaries.LANGUAGE, summaries.HASHTAG], ids=lambda s: s.table)
def test_merged_summary_equals_recomputed(spark, root, scratch, summary):
    from plover.operators import reports as rep

    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    history = parquet_store(spark, root).read(summary.shape.table)
    store.append(history, summary.shape.table)
    summaries.start_summary(store, summary, history)
    log, _ = message_log(spark, root, scratch, summary.shape.topic)
    merged = summaries.merge_stream(spark, log, store, summary)
    full = {summaries.USER: rep.user_stats, summaries.LANGUAGE: rep.language_stats, summaries.HASHTAG: rep.hashtag_stats}[summary]
    want = full(store.read(summary.shape.table))
    assert_same_rows(merged.collect(), want.collect())
    summaries.compact(store, summary)
    assert_same_rows(summaries.read_summary(store, summary).collect(), want.collect())


def test_replay_after_compaction_counts_once(spark, scratch):
    """Two summaries follow one stream, beside the history job's summaries in the same store."""
    from plover.operators import reports as rep
    from plover.plans.history import history_summaries
    from plover.schemas import ANALYTICS, BASE_TABLES
    from test_ingest import MSG_SCHEMA, log_rows

    def batch(*items):
        # Made-up analytics messages for the test.
        text = '{{"username": {}, "followers": {}, "engagement": 2, "language": "en"}}'
        rows = [(f"analytics_{n}", text.format(name, n).encode(), 0, n) for n, name in items]
        return spark.createDataFrame(log_rows("analytics", rows), MSG_SCHEMA)

    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    for table in BASE_TABLES:
        store.create_if_absent(table, TABLE_SCHEMAS[table])
    both = (summaries.USER, summaries.LANGUAGE)
    for summary in both:
        summaries.start_summary(store, summary, store.read(ANALYTICS.table))
    handler = ingest.BatchIngest(store, ANALYTICS, reports={s.partial_table: s.partials for s in both})
    handler(batch((1, '"a"'), (2, "null")), 0)
    last = batch((3, '"a"'), (4, '"b"'))
    handler(last, 1)
    history_summaries(spark, store, store)
    for summary in both:
        summaries.compact(store, summary)
    handler(last, 1)
    rows = store.read(ANALYTICS.table)
    assert rows.count() == 4
    for summary, full in zip(both, (rep.user_stats, rep.language_stats)):
        assert_same_rows(summaries.read_summary(store, summary).collect(), full(rows).collect())


def python_accepted(messages, shape, stored_keys, with_time=False):
    """First valid message per record key (timestamp, partition, offset), keys not stored."""
    from test_decode import python_decode, python_reason

    best = {}
    for r in messages:
        key = bytes(r.key).decode("utf-8", errors="replace") if r.key is not None else None
        fields, corrupt, empty = python_decode(bytes(r.value) if r.value is not None else None, shape)
        if python_reason(fields, corrupt, empty, key, shape) is not None:
            continue
        record_key = fields[shape.post_id] if shape.post_id else key
        rank = (r.timestamp, r.partition, r.offset)
        if record_key not in best or rank < best[record_key][0]:
            best[record_key] = (rank, fields)
    if with_time:
        return {k: (rank[0], f) for k, (rank, f) in best.items() if k not in stored_keys}
    return {k: f for k, (_, f) in best.items() if k not in stored_keys}


def test_hourly_batch_reports_match_python(spark, root):
    import collections
    import datetime as dt

    from plover.schemas import ANALYTICS

    msgs = parquet_store(spark, root).read("messages")
    stored = {r[0] for r in parquet_store(spark, root).read(PROCESSED.table).select("tweet_id").collect()}

    def hour(ts):
        return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)

    processed = python_accepted(msgs.where(F.col("topic") == PROCESSED.topic).collect(), PROCESSED, stored, with_time=True)
    want = collections.Counter((hour(t), f["user"]) for t, f in processed.values())
    got = {(r.batch_start, r.user): r.tweet_count for r in batches.batch_user_counts(spark, root).collect()}
    assert got == dict(want)

    analytics = python_accepted(msgs.where(F.col("topic") == ANALYTICS.topic).collect(), ANALYTICS, set(), with_time=True)
    sums = {}
    for t, f in analytics.values():
        k = (hour(t), f["username"])
        if f["engagement"] is not None:
            sums[k] = (sums.get(k) or 0) + f["engagement"]
        else:
            sums.setdefault(k, None)
    got = {(r.batch_start, r.username): r.total_engagement for r in batches.batch_top_users(spark, root).collect()}
    assert got == sums
    assert all(isinstance(k[0], dt.datetime) for k in got)


@pytest.mark.parametrize("shape_name", ["raw", "processed", "analytics"])
def test_ingest_of_real_messages_matches_python(spark, root, scratch, shape_name):
    from plover.schemas import SHAPES

    shape = {s.name: s for s in SHAPES}[shape_name]
    before = parquet_store(spark, root).read(shape.table)
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    store.append(before, shape.table)
    log, msgs = message_log(spark, root, scratch, shape.topic)
    ingest.await_all(spark, [ingest.start_ingest(spark, log, store, shape)])
    stored_keys = set() if shape.post_id is None else {r[0] for r in before.select(shape.post_id).collect()}
    want = python_accepted(msgs.collect(), shape, stored_keys)
    after = store.read(shape.table)
    new = after.where(F.col("source_key").isNotNull()) if shape.post_id is None else after.join(before.select(shape.post_id), shape.post_id, "left_anti")
    got = {(r["source_key"] if shape.post_id is None else r[shape.post_id]): {n: r[n] for n in shape.names} for r in new.collect()}
    assert got == want
    assert after.count() == before.count() + len(want)
