"""Removal of word windows that repeat across or within documents.

Counting every window exactly would shuffle a row for each word of the corpus. So each
partition first counts in a count-min sketch, and the sketches are merged. A repeated window
repeats every shorter run inside it; counting only the run with the lowest hash of each window
keeps the sketch small, and its count is still never below the window's. Only windows whose
estimate is two or more go on to the exact grouping, so none that repeats is lost. There,
neighbouring windows travel together, and equal runs of them are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.bitmaps import SEGMENT_BITS, SEGMENTS, in_segments, is_set, merged
from plover.llm.rows import beside_matches, read_table, stored, text_part, with_text
from plover.llm.texts import groups, lowest, mix, ranges, run_hashes, span_hashes, word_hashes

WINDOW = 20
SKETCH_ROWS = 2
#: The merged sketch is broadcast, at one bit a cell. Beyond this size its cells fill up: more windows are then
#: grouped exactly, and the result stays the same.
MOST_SKETCH_BYTES = 64 << 20
#: Bytes of text for each cell in a row of the sketch.
CELL_TEXT = 8
#: Neighbouring windows that travel as one row at most.
MOST_JOINED = 64


def sketch_bits(docs: DataFrame, text_col: str) -> int:
    """Cells in a row of the sketch, as a power of two, for all the text there is."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    most = MOST_SKETCH_BYTES * 8 // SKETCH_ROWS
    return int(np.clip(total // CELL_TEXT, 1 << SEGMENT_BITS, most)).bit_length()


def marks(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window starts that lies within one document, and the lowest hash of the shorter runs in it."""
    short = (window + 1) // 2
    starts = ranges(first[:-1], np.maximum(np.diff(first) - window + 1, 0))
    return starts, lowest(run_hashes(hashes, short), window - short + 1)[starts]


def chosen_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """The hash of each shorter run that is the lowest of some window, once for each place it stands at."""
    starts, low = marks(hashes, first, window)
    short = (window + 1) // 2
    runs, width = run_hashes(hashes, short), window - short + 1
    of_windows = np.zeros(len(runs) + width - 1, np.uint64)
    of_windows[starts + width - 1] = low
    return runs[runs == ~lowest(~of_windows, width)]


def cells(values: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each value in each row of the sketch."""
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)[:, None]
    return (mix(values + rows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)) + (rows << np.uint64(bits))


def repeated_cells(docs: DataFrame, text_col: str, window: int, units: Callable = word_hashes) -> tuple[Broadcast, int]:
    """The merged sketch with a bit for each cell that counts two or more, and the bits of a cell's number.

    units makes bytes and row starts the hashes that windows consist of, and where each row's begin.
    """
    bits = sketch_bits(docs, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, data, offsets in groups(batch.column(0)):
                yield cells(chosen_runs(*units(data, offsets), window), bits).ravel()

    parts = docs.select(text_col).mapInArrow(lambda batches: in_segments(count(batches), 2), SEGMENTS)
    return docs.sparkSession.sparkContext.broadcast(merged(parts, SKETCH_ROWS << bits, 2)), bits


def estimated_repeated(values: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    return np.logical_and.reduce([is_set(sketch, row) for row in cells(values, bits)])


def pieces(own: np.ndarray, second: np.ndarray, low: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut windows into runs of neighbours with the same lowest inner run, at most MOST_JOINED long.

    Returns where each piece begins, both hashes of its windows in order, and whether one of them may stand in it twice.
    The cuts depend on the words alone, so copies of a passage are cut alike but for its ends.
    """
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (doc[1:] != doc[:-1]) | (low[1:] != low[:-1])
    place = np.arange(len(starts))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % MOST_JOINED == 0
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(starts))
    piece = np.cumsum(new) - 1
    marked = mix(own + piece.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(marked)
    twice = np.zeros(len(begins), bool)
    twice[piece[order[1:][marked[order[1:]] == marked[order[:-1]]]]] = True
    return begins, span_hashes(own, begins, ends), span_hashes(second, begins, ends), twice


def repeated_windows(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, start, windows): neighbouring windows whose words also start earlier, each in a row with a
    smaller (doc_id, part), nulls first, or earlier in the same one. start counts words from 0.

    Neighbouring windows travel as one piece. Where a whole piece also stands earlier, so do all its windows. Only
    the earliest copy of each different piece is compared by single windows, and only if another different piece
    has the same lowest inner run, since equal windows have equal ones.
    """
    sketch, bits = repeated_cells(docs, text_col, window)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_part(F.col(text_col)).alias("part"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in groups(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                starts, low = marks(hashes, first, window)
                likely = estimated_repeated(low, sketch.value, bits)
                starts, low = starts[likely], low[likely]
                if not len(starts):
                    continue
                doc = np.searchsorted(first, starts, "right") - 1
                # With a second hash, different windows don't meet by chance in corpora of any size.
                own, second = run_hashes(hashes, window)[starts], run_hashes(mix(hashes), window)[starts]
                begins, piece, check, twice = pieces(own, second, low, doc, starts)
                at = pa.array(doc[begins] + begin)
                lists = pa.array(np.append(begins, len(starts)).astype(np.int32))
                columns = {
                    "piece": pa.array(piece.view(np.int64)),
                    "check": pa.array(check.view(np.int32)[::2]),
                    "low": pa.array(low[begins].view(np.int64)),
                    "twice": pa.array(twice),
                    "doc_id": batch.column("doc_id").take(at),
                    "part": batch.column("part").take(at),
                    "start": pa.array((starts - first[doc])[begins].astype(np.int32)),
                    "words": pa.ListArray.from_arrays(lists, pa.array(own.view(np.int64))),
                    "checks": pa.ListArray.from_arrays(lists, pa.array(second.view(np.int32)[::2])),
                }
                yield pa.record_batch(list(columns.values()), list(columns))

    found = rows.mapInArrow(candidates, f"piece long, check int, low long, twice boolean, doc_id {kind}, part int, start int, words array<long>, checks array<int>")
    place = F.struct("doc_id", "part", "start")
    different = found.groupBy("piece", "check").agg(F.min(place).alias("earliest"), F.count("*").alias("n"), F.max("twice").alias("twice"), F.min("low").alias("low"))
    different = stored(different, "different")
    shared = different.groupBy("low").agg(F.count("*").alias("pieces")).where("pieces > 1").select("low", F.lit(True).alias("shared"))
    asked = different.join(shared, "low", "left").select("piece", "check", "earliest", "n", (F.col("twice") | F.col("shared").isNotNull()).alias("open"))
    met = found.select("piece", "check", "doc_id", "part", "start", "words", "checks").join(asked.where("n > 1 or open"), ["piece", "check"])
    later = ~place.eqNullSafe(F.col("earliest"))
    single = F.when(~later, F.arrays_zip("words", "checks"))
    met = stored(met.where(later | F.col("open")).select("doc_id", "part", "start", F.size("words").alias("windows"), single.alias("single")), "met")
    windows = met.where("single is not null").select("doc_id", "part", F.col("start").alias("first"), F.posexplode("single").alias("at", "window"))
    windows = windows.select("doc_id", "part", (F.col("first") + F.col("at")).alias("start"), "window.words", "window.checks")
    earliest = windows.groupBy("words", "checks").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(earliest, ["words", "checks"]).where(later).select("doc_id", "part", "start", F.lit(1).alias("windows"))
    return met.where("single is null").drop("single").unionByName(again)


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of docs as the struct `row`, with n_words, n_removed and kept_text.

    A word goes if a window over it also starts earlier, as repeated_windows() says. kept_text has the
    other words, one space apart. Null and empty texts have no words. Rows equal in id and text are one
    document: none of them makes another one's words repeats.
    """
    places = repeated_windows(docs, window, id_col, text_col)
    by_doc = places.groupBy("doc_id", "part").agg(F.collect_set(F.struct("start", "windows")).alias("starts"))
    joined = beside_matches(docs, by_doc, id_col, text_col)
    inner = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, removed = batch.column("row"), batch.column("starts")
            texts = rows.field(inner)
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(texts, removed):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    at, windows = (starts.values.field(k).to_numpy() for k in range(2))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + windows - 1 + window, -1)
                    covered = np.cumsum(gone[:-1]) > 0
                    kept.append(b" ".join(words[k] for k in np.flatnonzero(~covered)))
                    n_removed.append(int(covered.sum()))
                else:
                    kept.append(b" ".join(words))
                    n_removed.append(0)
                n_words.append(len(words))
            yield pa.record_batch([rows, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    return joined.select("row", "starts").mapInArrow(keep, f"row {joined.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def deduplicated(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with repeated words cut from their texts. Rows left without a word go; texts without repeats stay as they are."""
    kept = without_repeats(docs, window, id_col, text_col).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row").getField(text_col))
    return kept.select(*with_text(docs, text, text_col))


def kept_words(spark, folder: str) -> DataFrame:
    """How many words each document has and loses as repeats, and the hash of what it keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = without_repeats(docs)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
