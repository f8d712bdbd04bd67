"""Streaming ingest: first-wins keys, append-only writes, restart and replay safety."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from test_decode import python_decode, python_reason

from plover.plans.catalog import TABLE_SCHEMAS
from plover.schemas import ANALYTICS, PROCESSED, RAW
from plover.sources.messages import FileTransport
from plover.sources.store import JdbcStore, ParquetStore
from plover.streaming import ingest

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
MSG_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string"


def raw_value(pid, text, retweets=1):
    # Made-up post for the test.
    return json.dumps(
        {"id_str": pid, "text": text, "created_at": "Sun Feb 01 00:00:00 +0000 2026", "hashtags": "#t",
         "user_id": "u" + str(pid), "user_name": "n", "retweet_count": retweets, "favorite_count": 0, "lang": "en"}
    ).encode()


def log_rows(topic, items, start_offset=0):
    """items: (key, value, partition, minutes after T0)."""
    return [
        (k.encode() if k else None, v, p, start_offset + i, T0 + dt.timedelta(minutes=m), topic)
        for i, (k, v, p, m) in enumerate(items)
    ]


def append_log(spark, transport, rows):
    transport.append_log(spark.createDataFrame(rows, MSG_SCHEMA))


def brute_force_first_wins(rows, stored_ids):
    best = {}
    for key, value, part, off, ts, topic in rows:
        fields, corrupt, empty = python_decode(value, RAW)
        if python_reason(fields, corrupt, empty, key, RAW) is not None:
            continue
        pid = fields["id_str"]
        cand = (ts, part, off, fields["text"])
        if pid not in best or cand < best[pid]:
            best[pid] = cand
    return {pid: c[3] for pid, c in best.items() if pid not in stored_ids}


@pytest.fixture
def raw_store(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    seed = spark.createDataFrame([("s1", "stored", None, None, None, None, 1, 1, "en")], RAW.table_schema)
    store.append(seed, RAW.table)
    return store


def stored_texts(store):
    return {r.id_str: r.text for r in store.read(RAW.table).collect()}


def test_ingest_first_wins_and_restart(spark, scratch, raw_store):
    log = FileTransport(f"{scratch}/log", max_files_per_trigger=1)
    first = log_rows("raw_tweets", [
        ("raw_1", raw_value("1", "one-first"), 0, 1),
        ("raw_1", raw_value("1", "one-retry"), 0, 2),
        ("raw_2", raw_value("2", "two"), 1, 1),
        ("raw_s1", raw_value("s1", "already stored"), 1, 2),
        ("raw_3", b"{bad", 0, 3),
        ("raw_4", b'{"id_str": "4", "retweet_count": "7"}', 0, 4),
    ])
    second = log_rows("raw_tweets", [
        ("raw_1", raw_value("1", "one-resend", 9), 0, 60),
        ("raw_5", raw_value("5", "five"), 1, 61),
        (None, raw_value("6", "six, no key"), 1, 62),
    ], start_offset=10)
    append_log(spark, log, first)
    append_log(spark, log, second)
    ingest.await_all(spark, [ingest.start_ingest(spark, log, raw_store, RAW)])
    expected = {"s1": "stored", **brute_force_first_wins(first + second, {"s1"})}
    assert stored_texts(raw_store) == expected

    third = log_rows("raw_tweets", [("raw_5", raw_value("5", "five again"), 1, 120), ("raw_7", raw_value("7", "seven"), 0, 121)], 20)
    append_log(spark, log, third)
    ingest.await_all(spark, [ingest.start_ingest(spark, log, raw_store, RAW)])
    expected = {"s1": "stored", **brute_force_first_wins(first + second + third, {"s1"})}
    assert stored_texts(raw_store) == expected
    assert raw_store.read(RAW.table).count() == len(expected)


def test_replayed_batch_rebuilds_the_same_rows(spark, scratch, raw_store):
    rows = log_rows("raw_tweets", [("raw_1", raw_value("1", "a"), 0, 1), ("raw_2", raw_value("2", "b"), 0, 2)])
    batch = spark.createDataFrame(rows, MSG_SCHEMA)
    handler = ingest.BatchIngest(raw_store, RAW)
    handler(batch, 0)
    handler(batch, 0)  # the same batch again, as after a crash before the commit
    assert sorted(stored_texts(raw_store)) == ["1", "2", "s1"]
    handler(batch, 1)  # a later batch with the same keys adds nothing
    assert raw_store.read(RAW.table).count() == 3


def test_analytics_keys_and_ids(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    seed = spark.createDataFrame([(7, None, "t", "u", "n", 1, 1, "en", "x")], ANALYTICS.table_schema)
    store.append(seed, ANALYTICS.table)
    log = FileTransport(f"{scratch}/log", max_files_per_trigger=1)
    value = json.dumps({"timestamp": "t", "user_id": "u", "username": "n", "followers": 1, "engagement": 2,
                        "language": "en", "location": "Unknown"}).encode()
    append_log(spark, log, log_rows("analytics", [("analytics_1", value, 0, 1), ("analytics_1", value, 0, 2), ("analytics_2", b"{}", 1, 1), (None, value, 1, 2)]))
    append_log(spark, log, log_rows("analytics", [("analytics_1", value, 0, 9), ("analytics_3", value, 0, 10)], 10))
    ingest.await_all(spark, [ingest.start_ingest(spark, log, store, ANALYTICS)])
    rows = store.read(ANALYTICS.table).collect()
    assert sorted((r.source_key or "") for r in rows) == ["", "analytics_1", "analytics_2", "analytics_3"]
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and min(i for i in ids if i != 7) > 7


def test_failed_batch_stops_the_job(spark, scratch, raw_store):
    log = FileTransport(f"{scratch}/log")
    append_log(spark, log, log_rows("raw_tweets", [("raw_1", raw_value("1", "a"), 0, 1)]))

    class Failing(ingest.BatchIngest):
        def __call__(self, batch, batch_id):
            raise RuntimeError("sink down")

    query = ingest.start_ingest(spark, log, raw_store, RAW, handler=Failing(raw_store, RAW))
    with pytest.raises(Exception):
        ingest.await_all(spark, [query])
    assert stored_texts(raw_store) == {"s1": "stored"}


def test_run_ingest_counts(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    log = FileTransport(f"{scratch}/log")
    append_log(spark, log, log_rows("raw_tweets", [("raw_1", raw_value("1", "a"), 0, 1), ("raw_1", raw_value("1", "b"), 0, 2), ("raw_x", b"", 0, 3)]))
    append_log(spark, log, log_rows("processed_tweets", [("proc_1", b'{"tweet_id": "1"}', 0, 1)]))
    append_log(spark, log, log_rows("analytics", [("analytics_1", b"{}", 0, 1), (None, b"{}", 0, 2)]))
    got = {r.table_name: tuple(r)[1:] for r in ingest.run_ingest(spark, log, store).collect()}
    assert got == {"raw_tweets": (0, 1, 1, 1), "processed_tweets": (0, 1, 0, 1), "analytics_data": (0, 1, 1, 1)}
    again = {r.table_name: tuple(r)[1:] for r in ingest.run_ingest(spark, log, store).collect()}
    assert again == {"raw_tweets": (1, 0, 0, 1), "processed_tweets": (1, 0, 0, 1), "analytics_data": (1, 0, 0, 1)}


def test_database_gets_the_same_reports_and_replays_once(spark, scratch):
    """An embedded, in-process Derby database holds what Parquet does, also after a replay."""
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{scratch}/derby.log")
    options = {"url": f"jdbc:derby:{scratch}/db;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver", "checkpointRoot": f"{scratch}/ck"}
    # Derby compares no CLOBs, which strings are by default.
    database = JdbcStore(spark, options, dict(TABLE_SCHEMAS), column_types={PROCESSED.table: "tweet_id VARCHAR(20)"})
    files = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    # Made-up posts for the test.
    posts = [json.dumps({"tweet_id": str(i), "user": f"u{i % 2}", "hashtags": "#t", "retweets": i, "likes": 1}).encode() for i in range(5)]
    rows = log_rows("processed_tweets", [(f"proc_{i}", post, 0, i) for i, post in enumerate(posts)])
    batches = [spark.createDataFrame(part, MSG_SCHEMA) for part in (rows[:3], rows[2:])]
    for store in (database, files):
        store.create_if_absent(PROCESSED.table, PROCESSED.table_schema)
        handler = ingest.BatchIngest(store, PROCESSED)
        for batch_id in (0, 1, 1):
            handler(batches[batch_id], batch_id)
    for table in (PROCESSED.table, *ingest.BATCH_REPORTS[PROCESSED.name]):
        columns = files.read(table).columns
        stored = [sorted(map(repr, map(tuple, s.read(table).select(*columns).collect()))) for s in (database, files)]
        assert stored[0] and stored[0] == stored[1], table
