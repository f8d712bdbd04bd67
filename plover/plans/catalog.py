"""The tables the jobs read, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plover.schemas import ANALYTICS, ARCHIVE, ARCHIVE_SCHEMA, ERASED, ERASED_SCHEMA, MESSAGE_SCHEMA, PROCESSED, RAW, SHAPES, TWEET_SCHEMA
from plover.sources.store import ParquetStore

TWEET_TABLE_SCHEMA = T.StructType(TWEET_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    RAW.table: RAW.table_schema,
    PROCESSED.table: PROCESSED.table_schema,
    ANALYTICS.table: ANALYTICS.table_schema,
    "tweets": TWEET_TABLE_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    ARCHIVE: ARCHIVE_SCHEMA,
    ERASED: ERASED_SCHEMA,
}


def parquet_store(spark: SparkSession, root: str) -> ParquetStore:
    """The store of base tables, tweets and messages kept as Parquet under ``root``."""
    return ParquetStore(spark, root, dict(TABLE_SCHEMAS))


def stored_columns(df: DataFrame, table: str) -> DataFrame:
    """A base table's columns as the reports see them (without ingestion bookkeeping)."""
    shape = {s.table: s for s in SHAPES}[table]
    extra = ["id"] if table == ANALYTICS.table else []
    return df.select(*extra, *shape.names)
