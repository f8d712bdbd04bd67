"""Archiving, erasing and compacting against plain Python on the smallest tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from test_ingest import append_log, log_rows, raw_value

from plover.functions import event_time
from plover.plans import lifecycle
from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.schemas import ANALYTICS, ARCHIVE, BASE_TABLES, PROCESSED, RAW, USER_SUMMARY
from plover.sources.messages import FileTransport
from plover.sources.store import ParquetStore
from plover.streaming import ingest

FEBRUARY_15 = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


@pytest.fixture
def source(spark, data_dir):
    return parquet_store(spark, f"{data_dir}/sf0.001")


@pytest.fixture
def store(spark, scratch, source):
    """Copies of the four tables; the raw posts in two batches."""
    target = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    raw = source.read(RAW.table)
    for part in (raw.where("id_str like '%1'"), raw.where("id_str not like '%1'")):
        target.append(part, RAW.table)
    for name in (PROCESSED.table, ANALYTICS.table, ARCHIVE):
        target.append(source.read(name), name)
    return target


def rows(store, name):
    return store.read(name).collect()


def test_old_posts_move_to_the_archive(store, source, spark):
    raw, archive = (source.read(n) for n in (RAW.table, ARCHIVE))
    old = {r.id_str for r in raw.where(event_time("created_at") < F.lit(FEBRUARY_15)).collect()}
    held = {r.id_str: tuple(r) for r in archive.collect()}
    moved = {r.id_str: tuple(r) for r in raw.select(*archive.columns).collect() if r.id_str in old}
    assert len(old) > 50 and old & held.keys() and old - held.keys()
    # An earlier run that stopped after it had copied some posts.
    store.append(raw.select(*archive.columns).where(F.col("id_str").isin(sorted(old - held.keys())[:20])), ARCHIVE)
    for _ in range(2):
        got = lifecycle.archive_old_posts(store, FEBRUARY_15)
        assert_same_rows(got.collect(), list((moved | held).values()))
        assert {r.id_str for r in rows(store, RAW.table)} == {r.id_str for r in raw.collect()} - old


def test_archived_posts_are_not_stored_again(store, spark):
    lifecycle.archive_old_posts(store, FEBRUARY_15)
    gone = rows(store, ARCHIVE)[0].id_str
    messages = spark.createDataFrame(log_rows("raw_tweets", [("raw", raw_value(gone, "again"), 0, 1), ("raw", raw_value("new", "x"), 0, 2)]), "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string")
    ingest.BatchIngest(store, RAW)(messages, 0)
    ids = {r.id_str for r in rows(store, RAW.table)}
    assert "new" in ids and gone not in ids


def test_erased_accounts_go_and_stay_out(store, source, spark):
    before = {name: [r.asDict() for r in source.read(name).collect()] for name in (*BASE_TABLES, ARCHIVE)}
    user = min(((-n, u) for u, n in Counter(r["user_id"] for r in before[RAW.table]).items() if u is not None))[1]
    gone = {name: [r for r in found if r.get("user_id") == user] for name, found in before.items()}
    posts = {r["id_str"] for r in gone[RAW.table] + gone[ARCHIVE]}
    known = {r["id_str"] for r in before[RAW.table] + before[ARCHIVE]}
    names = {r.get("user_name", r.get("username")) for found in gone.values() for r in found} - {None}
    gone[PROCESSED.table] = [r for r in before[PROCESSED.table] if r["tweet_id"] in posts or r["tweet_id"] not in known and r["user"] in names]
    expected = {name: (len(gone[name]), len(found) - len(gone[name])) for name, found in before.items()}
    assert all(n > 0 for n, _ in expected.values())

    accounts = spark.createDataFrame([(user,), (None,), (user,)], "user_id string")
    result = lambda df: {r.table_name: (r.rows_removed, r.rows_after) for r in df.collect()}
    assert result(lifecycle.erase_accounts(store, accounts)) == expected
    for name in before:
        left = [tuple(r.values()) for r in before[name] if r not in gone[name]]
        assert_same_rows(store.read(name).select(*before[name][0].keys()).collect(), left)
    counted = Counter(r["username"] for r in before[ANALYTICS.table] if r["user_id"] != user)
    assert {r.username: r.tweet_count for r in rows(store, USER_SUMMARY)} == counted
    assert result(lifecycle.erase_accounts(store, accounts)) == {name: (0, left) for name, (_, left) in expected.items()}

    # All messages again, as after a replay: nothing of the account comes back.
    messages = source.read("messages")
    for shape in (RAW, PROCESSED, ANALYTICS):
        ingest.BatchIngest(store, shape, reports={})(messages, 0)
    assert store.read(RAW.table).count() > expected[RAW.table][1]
    for name in (RAW.table, ANALYTICS.table):
        assert store.read(name).where(F.col("user_id") == user).isEmpty()
    assert not posts & {r.tweet_id for r in rows(store, PROCESSED.table)}


def test_an_erasure_that_fails_changes_nothing(store, spark, monkeypatch):
    before = {name: store.read(name).count() for name in (*BASE_TABLES, ARCHIVE)}
    broken = lambda tables: {USER_SUMMARY: spark.range(1).select(F.raise_error(F.lit("no")).alias("x"))}
    monkeypatch.setattr(lifecycle, "summaries", broken)
    with pytest.raises(Exception):
        lifecycle.erase_accounts(store, store.read(RAW.table).select("user_id"))
    assert {name: store.read(name).count() for name in before} == before


def test_small_files_are_merged_beside_a_stream(spark, scratch):
    log = FileTransport(f"{scratch}/log", max_files_per_trigger=1)
    store = ParquetStore(spark, f"{scratch}/store", dict(TABLE_SCHEMAS))
    for part in range(4):
        posts = [(f"raw_{part}{i}", raw_value(f"{part}{i}", "t"), 0, i) for i in range(3)]
        append_log(spark, log, log_rows("raw_tweets", posts, 10 * part))
    follow = lambda: ingest.await_all(spark, [ingest.start_ingest(spark, log, store, RAW)])
    follow()
    stored = sorted(rows(store, RAW.table))
    newest = max(store.batch_folders(RAW.table))
    last = store.read_batch(RAW.table, newest).collect()
    (result,) = lifecycle.compact_tables(store, (RAW.table,)).collect()
    assert (result.rows, sorted(rows(store, RAW.table))) == (12, stored) and result.files_after <= 2 < result.files_before
    assert store.read_batch(RAW.table, newest).collect() == last

    again = [(f"raw_{r.id_str}", raw_value(r.id_str, "t"), 0, i) for i, r in enumerate(last)]
    messages = spark.createDataFrame(log_rows("raw_tweets", again), "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string")
    ingest.BatchIngest(store, RAW)(messages, newest)  # the last batch is delivered once more
    assert sorted(rows(store, RAW.table)) == stored
    assert store.remove_unused(RAW.table) == []
    assert sorted(rows(store, RAW.table)) == stored
    append_log(spark, log, log_rows("raw_tweets", [("raw_x", raw_value("x", "t"), 0, 1), again[0]], 90))
    follow()  # resumes from its checkpoint
    assert sorted(r.id_str for r in rows(store, RAW.table)) == sorted([r.id_str for r in stored] + ["x"])
    lifecycle.compact_tables(store, (RAW.table,))
    assert store.read(RAW.table).count() == 13


def test_batches_written_while_files_are_merged_are_kept(spark, scratch, monkeypatch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    row = lambda i: spark.createDataFrame([(i, "t", None, "#a", "u", "n", 1, 2, "en")], RAW.table_schema)
    for label in range(3):
        store.append(row(str(label)), RAW.table, label)
    other = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))  # as another process would have
    write, point = store._write_whole, store._point
    monkeypatch.setattr(store, "_write_whole", lambda tables: (write(tables), other.append(row("during"), RAW.table, 3))[0])
    late = f"{store.location(RAW.table)}/ingest_batch=4"
    monkeypatch.setattr(store, "_point", lambda change: (point(change), row("late").write.mode("ignore").parquet(late)))
    store.compact(RAW.table)
    assert sorted(r.id_str for r in rows(store, RAW.table)) == ["0", "1", "2", "during", "late"]
    assert other.remove_unused(RAW.table) != [] and store.read(RAW.table).count() == 5  # files of others stay
