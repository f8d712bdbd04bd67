"""Table stores: Parquet batches and atomic replacement, and a JDBC round trip on embedded Derby."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plover.plans import history
from plover.plans.catalog import TABLE_SCHEMAS
from plover.schemas import ANALYTICS, HASHTAG_SUMMARY, LANGUAGE_SUMMARY, RAW, USER_SUMMARY
from plover.sources.store import JdbcStore, ParquetStore


def _raw(spark, ids):
    return spark.createDataFrame([(i, "t", None, "#a", "u", "n", 1, 2, "en") for i in ids], RAW.table_schema)


def test_batches_replace_only_themselves(spark, scratch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    store.append(_raw(spark, ["1", "2"]), RAW.table, 0)
    store.append(_raw(spark, ["3"]), RAW.table, 1)
    store.append(_raw(spark, ["3", "4"]), RAW.table, 1)  # a retried batch 1
    assert sorted(r.id_str for r in store.read(RAW.table).collect()) == ["1", "2", "3", "4"]
    assert sorted(r.id_str for r in store.read_before(RAW.table, 1).collect()) == ["1", "2"]


def test_create_if_absent_never_touches_existing(spark, scratch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    assert store.create_if_absent(RAW.table, RAW.table_schema)
    assert store.read(RAW.table).count() == 0
    store.append(_raw(spark, ["1"]), RAW.table)
    assert not store.create_if_absent(RAW.table, RAW.table_schema)
    assert store.read(RAW.table).count() == 1


def test_replace_is_all_or_nothing(spark, scratch):
    store = ParquetStore(spark, scratch)
    store.replace({"a": spark.range(3), "b": spark.range(2)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 2)
    broken = spark.range(5).select(F.col("id"), F.assert_true(F.col("id") < 3).alias("check"))
    with pytest.raises(Exception):
        store.replace({"a": spark.range(10), "b": broken})
    assert (store.read("a").count(), store.read("b").count()) == (3, 2)
    store.replace({"a": spark.range(7)})
    assert store.read("a").count() == 7


def test_max_id_reads_the_newest_batch(spark, scratch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    rows = [(i, None, "t", "u", "n", 1, 1, "en", "x") for i in (5, 9)]
    store.append(spark.createDataFrame(rows, ANALYTICS.table_schema), ANALYTICS.table, 0)
    store.append(spark.createDataFrame([], ANALYTICS.table_schema), ANALYTICS.table, 1)
    assert store.max_id(ANALYTICS.table) == 9
    assert store.max_id(ANALYTICS.table, exclude_batch=0) is None


def test_rewriting_batches_leaves_the_others_alone(spark, scratch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    for label, ids in ((0, ["1", "2"]), (1, ["3"]), (2, ["4"])):
        store.append(_raw(spark, ids), RAW.table, label)
    ids = lambda df: sorted(r.id_str for r in df.collect())
    before = store.batch_folders(RAW.table)
    rows = store.read_batches(RAW.table).where("ingest_batch < 2 and id_str != '3'").withColumn("text", F.lit("new"))
    store.rewrite_batches({RAW.table: (rows, [0, 1])})
    assert {r.id_str: r.text for r in store.read(RAW.table).collect()} == {"1": "new", "2": "new", "4": "t"}
    after = store.batch_folders(RAW.table)
    assert after[2] == before[2] and after[0] != before[0] and after.keys() == before.keys()
    assert ids(store.read_batch(RAW.table, 0)) == ["1", "2"] and ids(store.read_before(RAW.table, 0)) == ["4"]
    assert store.storage([RAW.table]).collect()[0].table_rows == 3
    store.append(_raw(spark, ["1", "5"]), RAW.table, 0)  # the batch is written again
    assert ids(store.read(RAW.table)) == ["1", "4", "5"]
    broken = rows.withColumn("text", F.raise_error(F.lit("no")).cast("string"))
    with pytest.raises(Exception):
        store.rewrite_batches({RAW.table: (broken, [0])})
    assert ids(store.read(RAW.table)) == ["1", "4", "5"]


def test_largest_id_is_found_whatever_the_folder_times(spark, scratch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    row = lambda i: spark.createDataFrame([(i, None, "t", "u", "n", 1, 1, "en", "x")], ANALYTICS.table_schema)
    for i, label in ((1, None), (5, 0), (9, 1), (5, 0)):  # batch 0 is written again at last
        store.append(row(i), ANALYTICS.table, label)
    assert store.max_id(ANALYTICS.table) == 9
    store.append(row(12), ANALYTICS.table)
    assert store.max_id(ANALYTICS.table) == 12


def test_storage_counts_rows_and_bytes(spark, scratch):
    store = ParquetStore(spark, scratch, dict(TABLE_SCHEMAS))
    store.append(_raw(spark, ["1", "2", "3"]), RAW.table)
    row = store.storage([RAW.table]).collect()[0]
    assert row.table_rows == 3 and row.size_bytes > 0


def _derby_log_to(spark, folder):
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")


def test_history_summaries_over_jdbc(spark, scratch):
    """The history job reading from and writing to an embedded, in-process Derby database."""
    _derby_log_to(spark, scratch)
    url = f"jdbc:derby:{scratch}/db;create=true"
    options = {"url": url, "driver": "org.apache.derby.jdbc.EmbeddedDriver", "checkpointRoot": f"{scratch}/ck"}
    store = JdbcStore(spark, options, dict(TABLE_SCHEMAS))
    for shape_table, schema in ((RAW.table, RAW.table_schema),):
        store.create_if_absent(shape_table, schema)
    store.append(_raw(spark, ["1", "2"]), RAW.table)
    assert sorted(r.id_str for r in store.read(RAW.table).collect()) == ["1", "2"]
    parquet = ParquetStore(spark, f"{scratch}/pq", dict(TABLE_SCHEMAS))
    parquet.append(_raw(spark, ["1", "2"]), RAW.table)
    parquet.append(spark.createDataFrame([("p1", "t", "n", "#a", "ts", 1, 2)], "tweet_id string, text string, user string, hashtags string, timestamp string, retweets int, likes int"), "processed_tweets")
    parquet.append(spark.createDataFrame([(1, None, "ts", "u", "n", 10, 3, "en", "x")], ANALYTICS.table_schema), ANALYTICS.table)
    totals = history.history_summaries(spark, parquet, store).collect()[0]
    assert tuple(totals) == (2, 1, 1, 1)
    assert store.read(USER_SUMMARY).count() == 1
    assert store.read(HASHTAG_SUMMARY).count() == 1
    assert store.read(LANGUAGE_SUMMARY).count() == 1


def test_jdbc_storage_with_a_catalog_query(spark, scratch):
    _derby_log_to(spark, scratch)
    url = f"jdbc:derby:{scratch}/db2;create=true"
    # Derby's catalog has no sizes; a constant query stands in for one here.
    size_query = "SELECT 'RAW_TWEETS' AS table_name, 4096 AS size_bytes FROM SYSIBM.SYSDUMMY1 WHERE 'raw_tweets' IN ({tables})"
    options = {"url": url, "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    store = JdbcStore(spark, options, dict(TABLE_SCHEMAS), size_query=size_query.replace("'RAW_TWEETS'", "'raw_tweets'"))
    store.create_if_absent(RAW.table, RAW.table_schema)
    store.append(_raw(spark, ["1"]), RAW.table)
    row = store.storage([RAW.table]).collect()[0]
    assert (row.table_name, row.table_rows, row.size_bytes) == ("raw_tweets", 1, 4096)


def test_history_summaries_equal_the_reports(spark, scratch, data_dir):
    from compare import assert_same_rows
    from plover.operators import reports as rep
    from plover.plans.catalog import parquet_store

    source = parquet_store(spark, f"{data_dir}/odd")
    target = ParquetStore(spark, f"{scratch}/summaries")
    history.history_summaries(spark, source, target).collect()
    analytics = source.read(ANALYTICS.table)
    assert_same_rows(target.read(USER_SUMMARY).collect(), rep.user_stats(analytics).collect())
    assert_same_rows(target.read(LANGUAGE_SUMMARY).collect(), rep.language_stats(analytics).collect())
    assert_same_rows(target.read(HASHTAG_SUMMARY).collect(), rep.hashtag_stats(source.read("processed_tweets")).collect())


def test_jdbc_reads_in_parallel_by_predicates(spark, scratch):
    _derby_log_to(spark, scratch)
    options = {"url": f"jdbc:derby:{scratch}/db3;create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    store = JdbcStore(spark, options, dict(TABLE_SCHEMAS))
    store.create_if_absent(RAW.table, RAW.table_schema)
    rows = [(str(i), "t", None, "#a", "u", "n", i, 0, "en") for i in range(1, 5)]
    store.append(spark.createDataFrame(rows, RAW.table_schema), RAW.table)
    # Spark creates quoted lower-case column names; Derby keeps strings as CLOBs, so split on an int.
    halves = ['"retweet_count" < 3', '"retweet_count" >= 3']
    split = JdbcStore(spark, options, dict(TABLE_SCHEMAS), predicates={RAW.table: halves})
    df = split.read(RAW.table)
    assert df.rdd.getNumPartitions() == 2
    assert sorted(r.id_str for r in df.collect()) == ["1", "2", "3", "4"]


@pytest.mark.parametrize("single_file", [False, True])
def test_append_keeps_rows_that_plain_spark_wrote(spark, scratch, single_file):
    import glob
    import shutil

    folder = f"{scratch}/{'other' if single_file else RAW.table + '.parquet'}"
    _raw(spark, ["1", "2"]).coalesce(1).write.parquet(folder)
    if single_file:
        shutil.copy(glob.glob(f"{folder}/part-*")[0], f"{scratch}/{RAW.table}.parquet")
    store = ParquetStore(spark, scratch, TABLE_SCHEMAS)
    store.append(_raw(spark, ["3"]), RAW.table, batch_id=0)
    store.append(_raw(spark, ["3", "4"]), RAW.table, batch_id=0)
    assert sorted(r.id_str for r in store.read(RAW.table).collect()) == ["1", "2", "3", "4"]
