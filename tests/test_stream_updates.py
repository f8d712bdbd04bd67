"""Joined topics and rising counters against plain Python, over every message of the smallest tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from test_decode import python_decode, python_reason

from plover.plans.catalog import TABLE_SCHEMAS, parquet_store
from plover.schemas import ANALYTICS, PROCESSED, RAW
from plover.sources.messages import FileTransport
from plover.sources.store import ParquetStore
from plover.streaming import counters, enriched


@pytest.fixture(scope="module")
def messages(spark, data_dir):
    return parquet_store(spark, f"{data_dir}/sf0.001").read("messages").persist()



def accepted(rows, shape):
    """(arrival, key, fields) of every message that can be stored, in arrival order."""
    found = []
    for r in rows:
        if r.topic != shape.topic:
            continue
        key = bytes(r.key).decode("utf-8", "replace") if r.key is not None else None
        value = bytes(r.value) if r.value is not None else None
        fields, corrupt, empty = python_decode(value, shape)
        if python_reason(fields, corrupt, empty, key, shape) is None:
            found.append(((r.timestamp, r.partition, r.offset), key, fields))
    return sorted(found, key=lambda x: x[0])


def store_at(spark, folder):
    return ParquetStore(spark, folder, dict(TABLE_SCHEMAS))


@pytest.mark.parametrize("late", [RAW.topic, ANALYTICS.topic])
def test_complete_posts_whichever_topic_comes_first(spark, scratch, messages, late):
    log, store = FileTransport(f"{scratch}/log", max_files_per_trigger=1), store_at(spark, f"{scratch}/store")
    both = messages.where(F.col("topic").isin(RAW.topic, ANALYTICS.topic))
    for part in (both.where(F.col("topic") != late), both.where(F.col("topic") == late)):
        half = F.expr("timestamp < timestamp'2026-02-12'")
        log.append_log(part.where(half))
        enriched.join_topics(spark, log, store)  # each call restarts the stream
        log.append_log(part.where(~half))
    got = enriched.join_topics(spark, log, store)
    rows = both.collect()
    posts, authors = {}, {}
    for _, _, fields in accepted(rows, RAW):
        posts.setdefault(fields["id_str"], fields)
    for _, key, fields in accepted(rows, ANALYTICS):
        authors.setdefault(key, fields)
    expected = [
        (*[post[c] for c in RAW.names], authors[f"analytics_{i}"]["followers"], authors[f"analytics_{i}"]["location"])
        for i, post in posts.items()
        if f"analytics_{i}" in authors
    ]
    assert len(expected) > 50
    assert_same_rows(got.collect(), expected)
    assert_same_rows(enriched.join_topics(spark, log, store).collect(), expected)


def test_a_replayed_batch_joins_once(spark, scratch, messages):
    store = store_at(spark, f"{scratch}/store")
    store.schemas.update(enriched.SCHEMAS)
    for table, schema in enriched.SCHEMAS.items():
        store.create_if_absent(table, schema)
    handler = enriched.JoinTopics(store, broadcast_keys=0)
    for batch_id in (0, 0, 1):
        handler(messages, batch_id)
    rows = store.read(enriched.ENRICHED)
    assert rows.count() == rows.select("id_str").distinct().count() > 0


def test_counters_rise_to_the_highest_known(spark, scratch, data_dir, messages):
    log, store = FileTransport(f"{scratch}/log", max_files_per_trigger=1), store_at(spark, f"{scratch}/store")
    stored = parquet_store(spark, f"{data_dir}/sf0.001").read(PROCESSED.table)
    store.append(stored.where("tweet_id < '5'"), PROCESSED.table)
    store.append(stored.where("tweet_id >= '5'"), PROCESSED.table)
    own = messages.where(F.col("topic") == PROCESSED.topic)
    first = F.expr("timestamp < timestamp'2026-02-15'")
    log.append_log(own.where(first))
    counters.follow_counters(spark, log, store)
    log.append_log(own.where(~first))
    log.append_log(own.where(~first))  # sent again
    got = counters.follow_counters(spark, log, store).collect()

    table = {r.tweet_id: r.asDict() for r in stored.collect()}
    found = accepted(own.where(first).collect(), PROCESSED) + accepted(own.where(~first).collect(), PROCESSED)
    for _, _, fields in found:
        table.setdefault(fields["tweet_id"], dict(fields))
    for _, _, fields in found:
        row = table[fields["tweet_id"]]
        for c in counters.COUNTERS:
            row[c] = max((x for x in (row[c], fields[c]) if x is not None), default=None)
    assert_same_rows(got, [tuple(row[c] for c in PROCESSED.names) for row in table.values()])


def test_only_batches_with_risen_counters_are_rewritten(spark, scratch):
    store = store_at(spark, f"{scratch}/store")
    row = lambda i, n: (i, "t", "u", "#a", "ts", n, None)
    for label, rows in enumerate([[row("1", 5), row("2", None)], [row("3", 5)]]):
        store.append(spark.createDataFrame(rows, PROCESSED.table_schema), PROCESSED.table, label)
    before = store.batch_folders(PROCESSED.table)
    # Counters made up for the test: one rises, one is lower than known, one is of no stored post.
    seen = spark.createDataFrame([("2", 3, None), ("3", 4, None), ("9", 9, 9)], "tweet_id string, retweets int, likes int")
    counters.raise_counters(store, seen, 10)
    after = store.batch_folders(PROCESSED.table)
    assert after[0] != before[0] and after[1] == before[1]
    assert {r.tweet_id: r.retweets for r in store.read(PROCESSED.table).collect()} == {"1": 5, "2": 3, "3": 5}
    counters.raise_counters(store, seen, 0)
    assert store.batch_folders(PROCESSED.table) == after
