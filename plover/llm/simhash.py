"""Near-duplicate documents by SimHash fingerprints, found through a grid of segment popcounts.

A fingerprint of 64 bits is cut into 32 segments of two bits. The numbers of ones in the
segments are a point in a grid, and the Manhattan distance of two points never exceeds the
number of bits in which the fingerprints differ. Points within the greatest distance agree in
full on some of the grid's axis groups, so joining on those groups finds every pair; the
Manhattan distance then rules most others out, and the bits themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import beside, read_table, text_part
from plover.operators.hashtags import connected_components

SHINGLE = 4
MOST_BITS = 4
SEED = 42
#: Any two points within the greatest distance agree on all but so many axis groups.
SPARE_GROUPS = 3
ODD = np.uint64(0x5555555555555555)
#: A cell of more fingerprints is searched from its known members outwards, not pair by pair.
SMALL_CELL = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()  # of bytes: A-Z alone, and words parted by ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    ends = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, fingerprint) for each row; null and empty texts have fingerprint 0.

    part tells rows apart that share an id or have none.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time, as a copy of the whole batch would double the worker's memory.
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text"))
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), pa.array(found)], ["doc_id", "part", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_part(F.col(text_col)).alias("part"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(each, f"doc_id {kind}, part int, fingerprint long")


def counts_code(prints: np.ndarray) -> np.ndarray:
    """The ones of each two-bit segment as 00, 01 or 11: codes differ in as many bits as the points' Manhattan distance."""
    low, high = prints & ODD, (prints >> np.uint64(1)) & ODD
    return (low | high) | ((low & high) << np.uint64(1))


def cells(most_bits: int) -> np.ndarray:
    """A mask of the grid axes for each way to choose SPARE_GROUPS of the axis groups."""
    groups = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), most_bits + SPARE_GROUPS)]
    return np.array([sum(chosen) for chosen in combinations(groups, SPARE_GROUPS)], np.uint64)


def cell_links(prints: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one cell, at most one for each fingerprint."""
    codes, left, links = counts_code(prints), np.arange(len(prints)), []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            at, reached = reached[0], reached[1:]
            near = left[np.bitwise_count(codes[left] ^ codes[at]) <= most_bits]
            near = near[np.bitwise_count(prints[near] ^ prints[at]) <= most_bits]
            if len(near):
                links.append((np.full(len(near), prints[at]), prints[near]))
                left = np.setdiff1d(left, near, assume_unique=True)
                reached = np.concatenate([reached, near])
    return links


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(u, v): links between different fingerprints at most most_bits apart that keep every connected group connected."""
    masks = cells(most_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(own), 1 << 14):
                part = own[at : at + (1 << 14)]
                keys = (counts_code(part)[:, None] & masks) ^ (np.arange(len(masks), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.record_batch([keys.ravel().view(np.int64), np.repeat(part, len(masks)).view(np.int64)], ["cell", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; the last cell of a batch may go on in the next one."""
        held = np.empty((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
                whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            else:
                whole = held.shape[1]
            if not whole:
                continue
            cell, own = held[0, :whole], held[1, :whole].view(np.uint64)
            held = held[:, whole:]
            bounds = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
            sizes = np.diff(bounds)
            found = []
            small = np.repeat(np.where(sizes <= SMALL_CELL, sizes, 0), sizes)
            codes, place = counts_code(own), np.arange(whole) - np.repeat(bounds[:-1], sizes)
            for step in range(1, min(SMALL_CELL, int(sizes.max()))):
                a = np.flatnonzero(place + step < small)
                a = a[np.bitwise_count(codes[a] ^ codes[a + step]) <= most_bits]
                a = a[np.bitwise_count(own[a] ^ own[a + step]) <= most_bits]
                found.append((own[a], own[a + step]))
            for k in np.flatnonzero(sizes > SMALL_CELL):
                found += cell_links(own[bounds[k] : bounds[k + 1]], most_bits)
            if found:
                u, v = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.record_batch([u, v], ["u", "v"])

    spread_out = prints.select("fingerprint").mapInArrow(spread, "cell long, fingerprint long")
    return spread_out.repartition("cell").sortWithinPartitions("cell").mapInArrow(meet, "u long, v long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, part, fingerprint, component, component_id) for each row of docs.

    Fingerprints link at most_bits differing bits or fewer; component_id is the smallest id that
    links reach, the row's own included, and component the smallest fingerprint. Null and empty texts share fingerprint 0 and link like
    any other. Rows without an id are linked too, and get the smallest id of their group, or null.
    """
    spark = docs.sparkSession
    each = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    smallest = each.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    classes = connected_components(spark, smallest.select(F.col("fingerprint").alias("node")), links(smallest, most_bits))
    named = smallest.join(classes, smallest["fingerprint"] == classes["node"]).select("fingerprint", "component", "least")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component", "component_id")
    return each.join(by_print, "fingerprint").select("doc_id", "part", "fingerprint", "component", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row of docs with the smallest id of each group of near duplicates.

    Rows without an id stay only if their group has none with one. Rows equal in id and text are one document.
    """
    found = near_duplicates(docs, shingle, most_bits, id_col, text_col)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part")).alias("first"))
    kept = first.select("first.doc_id", "first.part", F.lit(True).alias("kept"))
    return beside(docs, kept, id_col, text_col).where("kept").select("row.*")


def simhash_groups(spark, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its group of near copies."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
