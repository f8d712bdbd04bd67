"""Documents as rows: telling them apart, and putting results back beside them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.bitmaps import SEGMENT_BITS, SEGMENTS, in_segments, is_set, merged

#: Cells, as a power of two, of the bitmap that tells which rows may have a match. It is broadcast, at one bit a cell.
MOST_KEY_BITS = 29


def text_part(text: Column) -> Column:
    """Tells rows apart that share an id, or have none, by their texts."""
    return F.hash(text)


def beside(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row of docs as the struct `row`, beside the columns that `found` has for its doc_id and part.

    Rows without a match have nulls there. No column of docs can clash, as all of them stay in the struct.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), text_part(F.col(text_col)).alias("_part"))
    on = F.col("_id").eqNullSafe(found["doc_id"]) & (F.col("_part") == found["part"])
    return rows.join(found, on, "left").drop("_id", "_part", "doc_id", "part")


def beside_matches(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The same as beside(), without shuffling the texts of rows that surely have no match.

    A bitmap of the keys in `found` tells them. When it fills up, more rows are shuffled, and the result stays the same.
    """
    found = stored(found, "matches")
    bits = int(np.clip((16 * found.count()).bit_length(), SEGMENT_BITS, MOST_KEY_BITS))

    def cells(keys: pa.Array) -> np.ndarray:
        return keys.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)

    keys = found.select(F.xxhash64("doc_id", "part"))
    parts = keys.mapInArrow(lambda batches: in_segments((cells(b.column(0)) for b in batches), 1), SEGMENTS)
    sent = docs.sparkSession.sparkContext.broadcast(merged(parts, 1 << bits, 1))

    @F.arrow_udf("boolean")
    def may_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(is_set(sent.value, cells(keys)))

    likely = may_match(F.xxhash64(F.col(id_col), text_part(F.col(text_col))))
    matched = beside(docs.where(likely), found, id_col, text_col)
    none = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in matched.columns[1:]]
    return matched.union(docs.where(~likely).select(F.struct("*").alias("row"), *none))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_text(docs: DataFrame, text: Column, text_col: str) -> list[Column]:
    """The columns of docs out of the struct `row`, with another text; n_chars, if there, follows it."""
    new = {"n_chars": F.char_length(text).cast("long"), text_col: text}
    return [new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, as spark.checkpoint.dir or the context names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as they are read back from compressed files in the session's shared folder."""
    folder = f"{shared_folder(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
