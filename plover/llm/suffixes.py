"""Removal of byte strings that occur more than once anywhere, by sorted suffixes.

A count-min sketch first tells which 400-byte windows may repeat. Each run of such windows with
the same lowest inner hash is one piece of text. Equal pieces count as one and travel once to the
shard of that hash, where every equal window meets them. A shard ranks the suffixes of its pieces
by their first bytes, by twice as many with each refinement, until windows of full length have
equal ranks only if they are equal. A shard too large for one task is dealt out by window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import beside_matches, read_table, stored, text_part
from plover.llm.substrings import estimated_repeated, marks, repeated_cells
from plover.llm.texts import BYTE_VALUES, groups, ranges, span_hashes

LENGTH = 400
#: A shard's suffixes are sorted together once it holds so many bytes, whole groups of pieces at a time.
SHARD_BYTES = 4 << 20
#: Bytes of different pieces beyond which a shard is dealt out by window.
LARGE_SHARD = 8 << 20
#: A second hash of bytes, so that windows are told apart by 128 bits.
OTHER_VALUES = np.random.default_rng(21).integers(1, 2**64, 256, np.uint64)
SPANS = "key binary, starts array<int>, ends array<int>"


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def prefix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """A rank for each suffix with `length` bytes or more left; equal ranks have equal first `length` bytes."""
    ranks, have = text.astype(np.int64), 1
    while have < length:
        step = min(have, length - have)
        pair = ranks[: len(ranks) - step] * (int(ranks.max(initial=0)) + 1) + ranks[step:]
        # The pairs of two bytes are small enough to go on with as they are.
        ranks = np.unique(pair, return_inverse=True)[1] if have + step > 3 else pair
        have += step
    return ranks


def repeated_starts(pieces: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each different piece, which of its windows occur again in it, in another one, or with another copy of it."""
    sizes = np.array([len(p) for p in pieces])
    firsts = np.cumsum(sizes) - sizes
    ranks = prefix_ranks(np.frombuffer(b"".join(pieces), np.uint8), length)
    windows = sizes - length + 1
    at = ranks[ranges(firsts, windows)]
    total = np.bincount(at, np.repeat(counts, windows))
    return np.split(total[at] > 1, np.cumsum(windows)[:-1])


def _spans(keys: pa.Array, repeated: list[np.ndarray], length: int) -> pa.RecordBatch:
    """The bytes that each piece's repeated windows cover, told which of its windows are."""
    edges = [np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).astype(np.int32) for own in repeated]
    lists = pa.array([e[::2] for e in edges], pa.list_(pa.int32())), pa.array([e[1::2] + length - 1 for e in edges], pa.list_(pa.int32()))
    return pa.record_batch([keys, *lists], ["key", "starts", "ends"])


def spans_by_window(pieces: DataFrame, length: int) -> DataFrame:
    """(key, starts, ends) of (key, piece, n) rows, by counting each window wherever it is; no task has all of a shard."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in groups(batch.column("piece")):
                n = np.diff(offsets) - length + 1
                starts, piece = ranges(offsets[:-1], n), np.repeat(np.arange(len(n)), n)
                hashes = [span_hashes(values[data], starts, starts + length).view(np.int64) for values in (BYTE_VALUES, OTHER_VALUES)]
                at = pa.array(piece + begin)
                yield pa.record_batch([batch.column("key").take(at), (starts - offsets[piece]).astype(np.int32), *hashes, batch.column("n").take(at)], ["key", "at", "a", "b", "n"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spans(batch.column("key"), [np.bincount(at.values.to_numpy()) > 0 for at in batch.column("at")], length)

    each = pieces.mapInArrow(windows, "key binary, at int, a long, b long, n long")
    repeated = each.groupBy("a", "b").agg(F.sum("n").alias("total")).where("total > 1")
    return each.join(repeated, ["a", "b"]).groupBy("key").agg(F.collect_list("at").alias("at")).mapInArrow(join_up, SPANS)


def repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, start, end) of bytes covered by strings of so many bytes that also start elsewhere."""
    sketch, bits = repeated_cells(docs, text_col, length, _bytes)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_part(F.col(text_col)).alias("part"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in groups(batch.column("text")):
                starts, low = marks(*_bytes(data, offsets), length)
                if not len(starts):
                    continue
                edges = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(low) != 0)]))
                sizes = np.diff(np.append(edges, len(starts)))
                keep = estimated_repeated(low[edges], sketch.value, bits)
                edges, sizes = edges[keep], sizes[keep]
                if not len(edges):
                    continue
                first, whole = starts[edges], data.tobytes()
                doc = np.searchsorted(offsets, first, "right") - 1
                pieces = [whole[a : a + n + length - 1] for a, n in zip(first.tolist(), sizes.tolist())]
                at = pa.array(doc + begin)
                yield pa.record_batch(
                    [low[edges].view(np.int64), pa.array(pieces, pa.binary()), batch.column("doc_id").take(at), batch.column("part").take(at), first - offsets[doc]],
                    ["shard", "piece", "doc_id", "part", "start"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows are different pieces, sorted by shard."""
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if not len(table):
                return
            pieces, counts = table.column("piece").to_pylist(), table.column("n").to_numpy()
            _, shard, n_pieces = np.unique(table.column("shard").to_numpy(), return_inverse=True, return_counts=True)
            # Copies of a piece repeat all its windows; if no other piece is in their shard, none needs to meet them.
            sorted_ones = np.flatnonzero((counts == 1) | (n_pieces[shard] > 1))
            found = [np.ones(len(p) - length + 1, bool) for p in pieces]
            if len(sorted_ones):
                for k, own in zip(sorted_ones, repeated_starts([pieces[k] for k in sorted_ones], counts[sorted_ones], length)):
                    found[k] = own
            yield _spans(table.column("key").combine_chunks(), found, length)

        for batch in batches:
            held.append(batch)
            if sum(b.column("piece").nbytes for b in held) >= SHARD_BYTES:
                table = pa.Table.from_batches(held)
                shards = table.column("shard").to_numpy()
                whole = int(np.searchsorted(shards, shards[-1]))
                yield from done(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from done(pa.Table.from_batches(held))

    pieces = rows.mapInArrow(cut, f"shard long, piece binary, doc_id {kind}, part int, start long")
    pieces = stored(pieces.withColumn("key", F.unhex(F.md5("piece"))), "pieces")
    different = stored(pieces.groupBy("shard", "key", "piece").agg(F.count("*").alias("n")), "different")
    sizes = different.groupBy("shard").agg(F.sum(F.octet_length("piece")).alias("size"))
    large = sizes.where(F.col("size") > LARGE_SHARD).select("shard").checkpoint()
    small = different.join(F.broadcast(large), "shard", "left_anti")
    spans = small.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, SPANS)
    if not large.isEmpty():
        spans = spans.union(spans_by_window(different.join(F.broadcast(large), "shard", "left_semi"), length))
    found = pieces.drop("piece", "shard").join(spans.where(F.size("starts") > 0), "key")
    each = found.select("doc_id", "part", "start", F.inline(F.arrays_zip("starts", "ends")))
    return each.select("doc_id", "part", (F.col("start") + F.col("starts")).alias("start"), (F.col("start") + F.col("ends")).alias("end"))


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of docs as the struct `row`, with n_bytes, n_removed, n_spans and the kept bytes.

    Every copy of a repeated string goes, the first one too. What is left may end within a character. Null and empty
    texts have no bytes. Of rows equal in id and text, each has the strings of the others again.
    """
    spans = repeated_strings(docs, length, id_col, text_col)
    by_doc = spans.groupBy("doc_id", "part").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = beside_matches(docs, by_doc, id_col, text_col)
    inner = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.column("row"), []
            for text, spans in zip(rows.field(inner), batch.column("spans")):
                text = (text.as_py() or "").encode()
                kept, last, n = [], 0, 0
                if spans.is_valid:
                    for start, end in zip(*(spans.values.field(k).to_pylist() for k in (0, 1))):
                        if start > last or not n:
                            kept.append(text[last:start])
                            n += 1
                        last = max(last, end)
                kept = b"".join([*kept, text[last:]])
                found.append((len(text), len(text) - len(kept), n, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([rows, *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select("row", "spans").mapInArrow(keep, f"row {joined.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def kept_bytes(spark, folder: str) -> DataFrame:
    """How many bytes each document has and loses as repeated strings, and the hash of what it keeps."""
    kept = without_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
