"""Store maintenance jobs: creating tables, backfilling from files, repartitioning, repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import event_time, message_key, utc_date
from plover.operators import decode as dec
from plover.operators import quality
from plover.operators.dedup import first_per_key
from plover.operators.shapes import SHAPE_COLUMNS
from plover.plans.catalog import stored_columns
from plover.schemas import ANALYTICS, SHAPES
from plover.sources.store import ParquetStore, TableStore, new_batch_label
from plover.streaming.ingest import assign_ids, new_rows


def ensure_base_tables(store: TableStore) -> DataFrame:
    """Create each missing base table empty with its declared schema; never touch existing ones.

    Returns ``table_name, row_count`` after the check.
    """
    for shape in SHAPES:
        store.create_if_absent(shape.table, shape.table_schema)
    counts = [
        store.read(s.table).agg(F.lit(s.table).alias("table_name"), F.count("*").alias("row_count")) for s in SHAPES
    ]
    return reduce(DataFrame.unionByName, counts)


def backfill_tweet_files(spark: SparkSession, tweets: DataFrame, store: TableStore) -> DataFrame:
    """Shape documents into the three tables, validate them, and append posts not yet stored.

    Returns ``table_name, rows_added``. Validation is the ingest's: a post id (or, for
    analytics, the message key ``analytics_<id>``) and strings within their widths.
    Documents that fail are written aside with their reason. Among repeated documents one
    is kept (the least by source file, post id and text). Rerunning adds nothing: raw and
    processed rows are keyed by post id, analytics rows by their message key.
    """
    label = new_batch_label()
    results = []
    for shape in SHAPES:
        shaped = tweets.select(
            F.struct("source_file", "id_str", "text").alias("_order"),
            message_key(shape.key_prefix, F.col("id_str")).alias("key"),
            *SHAPE_COLUMNS[shape.name](),
        )
        checked = shaped.withColumn("reason", dec.reject_reason(shape, F.lit(False), F.lit(False)))
        bad = checked.where(F.col("reason").isNotNull()).select("key", "reason", *shape.names)
        bad.write.mode("overwrite").parquet(f"{store.rejects_location(shape.table)}_backfill/run={label}")
        good = checked.where(F.col("reason").isNull()).withColumnRenamed("key", "source_key")
        winners = first_per_key(good.select("source_key", *shape.names, "_order"), shape.dedup_key, order=("_order",))
        winners = winners.drop("_order").persist()
        fresh = new_rows(winners, store.read(shape.table), shape).persist()
        try:
            if shape is ANALYTICS:
                top = store.max_id(shape.table)
                rows = assign_ids(fresh, (top or 0) + 1).select("id", "source_key", *shape.names)
            else:
                rows = fresh.select(*shape.names)
            rows = rows.persist()
            added = rows.count()
            store.append(rows, shape.table, label)
            rows.unpersist()
        finally:
            fresh.unpersist()
            winners.unpersist()
        results.append((shape.table, added))
    return spark.createDataFrame(results, "table_name string, rows_added bigint")


def partition_by_event_date(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``event_time`` (parsed, UTC) and ``event_date`` (its UTC date, null when it is null)."""
    return df.withColumn("event_time", event_time(time_column)).withColumn("event_date", utc_date("event_time"))


def partition_store_by_date(source: TableStore, target_root: str) -> DataFrame:
    """Rewrite each base table under ``target_root`` partitioned by UTC event date.

    Returns rows per ``event_date`` of raw_tweets, read back from the rewritten copy. Rows
    are rebalanced on the date: Spark splits a large date among as many tasks as its size
    asks for, and writes small ones together.
    """
    spark = None
    for shape in SHAPES:
        rows = stored_columns(source.read(shape.table), shape.table)
        dated = partition_by_event_date(rows, shape.time_column)
        spark = dated.sparkSession
        dated.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(
            f"{target_root}/{shape.table}"
        )
    raw = spark.read.parquet(f"{target_root}/{SHAPES[0].table}")
    return raw.groupBy(F.col("event_date").cast("date").alias("event_date")).agg(F.count("*").alias("rows"))


def dedupe_analytics_history(store: ParquetStore) -> DataFrame:
    """Keep one row per group of analytics rows equal in all but id (the smallest id), and
    replace the stored table atomically with the result."""
    current = store.read(ANALYTICS.table)
    repaired = quality.dedupe_analytics(current, carry=("source_key",))
    store.replace({ANALYTICS.table: repaired.select("id", "source_key", *ANALYTICS.names)})
    return stored_columns(store.read(ANALYTICS.table), ANALYTICS.table)
