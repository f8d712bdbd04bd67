"""Token ids in files of fixed-width bit-packed blocks.

Each id takes the fewest bits that hold the vocabulary. A Parquet row is a block of whole
documents: their ids in one run of bits, and how many each has. So id k of a block starts at bit
k times the width, and any stretch can be read without the rest. Blocks stand in order of
document id, and shard and block number them.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.rows import read_table, shared_folder
from plover.llm.tokens import Encoder, bits_needed, read_vocabulary

END_ID = 1
#: A block ends with the document that takes it to so many ids.
BLOCK_IDS = 1 << 16
#: Ids are packed and unpacked so many at a time; a multiple of eight, so that each step starts at a byte.
STEP = 1 << 15


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each id, one after the other."""
    steps = (ids[k : k + STEP].astype(">u4").view(np.uint8).reshape(-1, 4) for k in range(0, len(ids), STEP))
    return b"".join(np.packbits(np.unpackbits(part, axis=1)[:, 32 - width :]).tobytes() for part in steps)


def unpack_ids(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """`count` ids from number `start` on, as unsigned 32-bit integers."""
    found = np.empty(count, np.uint32)
    for k in range(0, count, STEP):
        n, bit = min(STEP, count - k), (start + k) * width
        raw = np.frombuffer(packed, np.uint8, -(-(bit % 8 + n * width) // 8), bit // 8)
        bits = np.zeros((n, 32), np.uint8)
        bits[:, 32 - width :] = np.unpackbits(raw)[bit % 8 :][: n * width].reshape(n, width)
        found[k : k + n] = np.packbits(bits, axis=1).view(">u4")[:, 0]
    return found


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids under path, documents in ascending order, those without an id first.

    Null and empty texts are the end id alone. Rows that share an id stand next to each other.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    sent, width = docs.sparkSession.sparkContext.broadcast(vocabulary), max(bits_needed(vocabulary), end_id.bit_length())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids_type = pa.list_(pa.int64())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = Encoder.shared(sent.value, end_id), TaskContext.get().partitionId()
        names, counts, held, block, start = [], [], [], 0, 0

        def done() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            columns = [pa.array([x]) for x in (shard, block, start, len(ids), width)]
            own = pa.concat_arrays(names)
            docs_of = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)
            packed = pa.array([pack_ids(ids, width)], pa.binary())
            return pa.record_batch([*columns, docs_of, pa.array([counts], ids_type), packed], ["shard", "block", "start", "n_ids", "width", "doc_ids", "counts", "ids"])

        total = 0
        for batch in batches:
            column = batch.column("doc_id")
            for k, ids in enumerate(encoder.encode(t.as_py() for t in batch.column("text"))):
                held.append(ids)
                names.append(column.slice(k, 1))
                counts.append(len(ids) // 4)
                total += len(ids) // 4
                if total >= BLOCK_IDS:
                    yield done()
                    names, counts, held, block, start, total = [], [], [], block + 1, start + total, 0
        if held:
            yield done()

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, block long, start long, n_ids long, width long, doc_ids array<{kind}>, counts array<long>, ids binary"
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids as little-endian unsigned 32-bit integers, and the number of
    ids of all documents before it."""
    stored = spark.read.parquet(path)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row for each task that wrote
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = stored.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first, width, packed = (batch.column(c)[k].as_py() for c in ("first", "width", "ids"))
                counts = batch.column("counts")[k].values.to_numpy()
                ids = unpack_ids(packed, width, 0, int(counts.sum())).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                own = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.record_batch([batch.column("doc_ids")[k].values, pa.array(first + ends - counts), pa.array(counts), pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.select((F.col("before") + F.col("start")).alias("first"), "width", "doc_ids", "counts", "ids").mapInArrow(
        unpack, f"doc_id {kind}, start long, n_tokens long, ids binary"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to new files in the session's shared folder, and sum up what these hold."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
