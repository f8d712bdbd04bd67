"""Packing tokenized documents into sequences of fixed capacity by bin completion.

Documents of one length are alike to the packing, so it works on the number of pieces of each
length: a table no longer than the capacity, however many documents there are. Around the
longest piece left, a branch-and-bound search looks for the filling that wastes least. That
filling is used as often as its lengths last, so the plan stays short too. The pieces then take
their places in parallel, each by its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.rows import read_table
from plover.llm.tokens import Encoder, read_vocabulary

CAPACITY = 4096
END_ID = 1


def fill(space: int, lengths: list[int], counts: list[int]) -> list[tuple[int, int]]:
    """The (length, copies) that leave the least of space; lengths fall, and longer ones are tried first."""
    best: list[tuple[int, int]] = []
    waste, seen = space, set()
    negative = [-n for n in lengths]
    rest = np.cumsum((np.array(lengths, np.int64) * np.array(counts, np.int64))[::-1])[::-1].tolist()

    def search(space: int, at: int, chosen: list[tuple[int, int]]) -> None:
        nonlocal best, waste
        if space < waste:
            best, waste = chosen, space
        for k in range(max(at, bisect_left(negative, -space)), len(lengths)):
            # Nothing from here on can waste less, or the same space was filled from here before.
            if not waste or space - rest[k] >= waste or (k, space) in seen:
                return
            seen.add((k, space))
            for copies in range(min(counts[k], space // lengths[k]), 0, -1):
                search(space - copies * lengths[k], k + 1, [*chosen, (lengths[k], copies)])
                if not waste:
                    return

    search(space, 0, [])
    return best


def plan(pieces: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, repeats, first sequence, offset), sorted, for so many pieces of each length.

    From the first rank on, the pieces of that length fill one place in each of `repeats` sequences, then the next
    place, which is a length further on.
    """
    left, ranks, rows, sequence = dict(pieces), dict.fromkeys(pieces, 0), [], 0
    order = sorted(left, reverse=True)
    while order:
        longest = order[0]
        counts = [left[n] for n in order]
        counts[0] -= 1
        chosen = dict(fill(capacity - longest, order, counts))
        chosen = {longest: 1 + chosen.pop(longest, 0)} | chosen
        repeats = min(left[n] // copies for n, copies in chosen.items())
        offset = 0
        for n, copies in chosen.items():
            rows.append((n, ranks[n], repeats, sequence, offset))
            ranks[n] += repeats * copies
            left[n] -= repeats * copies
            offset += n * copies
        sequence += repeats
        order = [n for n in order if left[n]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def numbered(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add the task, and each piece's place among those of its length that the task has."""
    so_far, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths, minlength=capacity + 1)
        place = np.empty_like(lengths)
        place[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
        place += so_far[lengths]
        so_far += counts
        yield pa.record_batch([*batch.columns, pa.array(np.full(len(place), task)), pa.array(place)], [*batch.schema.names, "task", "place"])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str, text_col: str, most_words: int | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, place): each text's ids, cut only where they exceed the capacity.

    Texts are encoded and pieces numbered in one pass, so that each core has one worker with an encoder in memory.
    most_words is explained at pack().
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(sent.value, end_id) if most_words is None else Encoder(sent.value, end_id, most_words)
        for batch in batches:
            found = []
            for k, ids in enumerate(encoder.encode(t.as_py() for t in batch.column("text"))):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    found.append((k, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            row, *columns = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), *(pa.array(c) for c in columns)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(lambda batches: numbered(cut(batches), capacity), f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, task long, place long")


def ranked(pieces: DataFrame) -> DataFrame:
    """Each piece's rank among those of its length, counted from 0, in place of task and place; no task gathers a length."""
    pieces = pieces.checkpoint()
    of_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = of_task.select("length", "task", before.alias("before"))
    return pieces.join(offsets, ["length", "task"]).select(*pieces.columns[:-2], (F.col("before") + F.col("place")).alias("rank"))


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", most_words: int | None = None
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of each piece of each row.

    Every row counts, those that are equal or have no id too. Null and empty texts are the end id alone.

    Python workers keep the encoder and the words it has learnt for later tasks. With most_words, each task has an
    encoder of its own that remembers about so many words, and nothing is kept. That takes more time and less memory.
    """
    spark = docs.sparkSession
    pieces = ranked(token_pieces(docs, read_vocabulary(tokenizer_path), capacity, end_id, id_col, text_col, most_words)).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row for each length up to capacity
    sent = spark.sparkContext.broadcast(plan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, repeats, sequence, offset = sent.value.T
        keys = (length << 48) + first
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (own << 48) + rank, "right") - 1
            copy, turn = np.divmod(rank - first[at], repeats[at])
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence[at] + turn), pa.array(offset[at] + copy * own)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(place, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of each document stands among the packed sequences; TOKENIZER_DIR has the vocabulary."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
