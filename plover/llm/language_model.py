"""Scores of texts by a word-pair model whose counts stand in a log-frequency Bloom filter.

The count of a word pair is rounded down to a level of a logarithmic scale, and the pair is put
into the filter once for each level up to that. Probing level after level until one is missing
gives the count back; the filter may make it larger by chance, never smaller. The filter is a
table of segments by hash, each as large as its pairs need, and a text's pairs are looked up
where their segment is. Words have exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.bitmaps import is_set
from plover.llm.rows import read_table, text_part
from plover.llm.texts import groups, mix, word_hashes
from plover.llm.toxicity import LOWER, held_out

END = np.uint64(0xE17D)
#: Words, and pairs, whose counts are broadcast at most; the others' are looked up in their segments.
COMMON = 1 << 19
#: Words of the training texts for each segment.
SEGMENT_WORDS = 1 << 22
STEPS = 2  # levels for each doubling of a count
PROBES = 3
FILTER_BITS = 10  # for each level of each pair
#: How many pairs seen it takes to trust a word's own pairs as much as the overall frequencies.
PRIOR = 30.0
CHUNK = 4 << 20
#: Words whose pairs travel together to their segments.
LOOKED_UP = 1 << 20
HIGH = np.uint64(0xFFFFFFFF << 32)
#: The half of a hash that a segment's filter goes by; the other half has led to the segment.
LOW = ~HIGH


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, an end after each row's last one, and where each row begins."""
    hashes, first = word_hashes(LOWER[data], offsets)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def pairs(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; an end stands before each row's first one.

    The upper half, which decides the segment, is that of the token itself unless it is common. So a segment has all
    that is known of its uncommon words, and no common word fills one.
    """
    both = mix(np.roll(own, 1) * np.uint64(3) + own)
    return np.where(common, both, (own & HIGH) | (both & LOW))


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    """Rises with the hash."""
    return ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _counted(rows: DataFrame) -> DataFrame:
    """(gram, count) of all words and ends in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def done() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.record_batch([grams.view(np.int64), n], ["gram", "n"])

        for batch in batches:
            for _, _, data, offsets in groups(batch.column("text")):
                held.append(tokens(data, offsets)[0])
                if sum(map(len, held)) > CHUNK:
                    yield done()
        if held:
            yield done()

    return rows.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _threshold(counts: DataFrame, most: int) -> int:
    """The least count for which at most `most` grams have it or more."""
    level = F.floor(F.log2("n") * 16).cast("int")
    sizes = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    total, least = 0, 2.0**62
    for at, n in sizes:  # some hundred levels at most
        if (total := total + n) > most:
            break
        least = 2 ** (at / 16)
    return int(np.ceil(least))


def _spots(grams: np.ndarray, level: int, cells: int) -> np.ndarray:
    """The filter's cells for a level of each gram, a row for each probe."""
    seeds = (np.arange(PROBES, dtype=np.uint64)[:, None] + np.uint64(level * PROBES + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(grams ^ seeds) & np.uint64(cells - 1)


def build_filter(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter for so many of each gram, a bit for each cell."""
    top = np.floor(np.log2(counts) * STEPS).astype(int) + 1
    cells = np.zeros(1 << max(3, int(top.sum() * FILTER_BITS - 1).bit_length()), bool)
    for k in range(1, top.max(initial=0) + 1):
        cells[_spots(grams[top >= k], k, len(cells))] = True
    return np.packbits(cells)


def as_stored(counts: np.ndarray) -> np.ndarray:
    """Counts rounded as the filter has them."""
    return np.ceil(2 ** (np.floor(np.log2(np.maximum(counts, 1)) * STEPS) / STEPS)) * (counts > 0)


def stored_counts(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The count of each gram as the filter has it; 0 where it has none."""
    found, left, level = np.zeros(len(grams)), np.arange(len(grams)), 1
    while len(left):
        left = left[np.logical_and.reduce([is_set(bitmap, row) for row in _spots(grams[left], level, len(bitmap) * 8)])]
        found[left] = np.ceil(2 ** ((level - 1) / STEPS))
        level += 1
    return found


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key among sorted keys; 0 for others."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _sorted(rows: DataFrame) -> tuple[np.ndarray, ...]:
    table = rows.toPandas()
    keys = table.iloc[:, 0].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], *(table.iloc[:, k].to_numpy(np.int64)[order] for k in range(1, table.shape[1]))


def _rows(batches: Iterator[pa.RecordBatch], key: str = "segment") -> Iterator[tuple[int, dict]]:
    """The key and the columns of each row; those of a key follow each other."""
    for batch in batches:
        for k, own in enumerate(batch.column(key).to_pylist()):
            yield own, {name: batch.column(name)[k] for name in batch.schema.names}


def _array(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind) if value.is_valid else np.zeros(0, kind)


def packed(values: np.ndarray) -> bytes:
    """The lowest byte of each number, then the next one of each, and so on: small numbers compress well like that."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    if not value.is_valid:
        return np.zeros(0, kind)
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each gram once, in order, with the sum of its counts."""
    order = np.argsort(grams)
    grams = grams[order]
    at = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
    return grams[at], np.add.reduceat(counts[order], at) if len(at) else counts


def pair_segments(learnt: DataFrame, common, segments: int, least: float) -> DataFrame:
    """(segment, bits, words, word_counts, pairs, pair_counts): the filter of all word pairs, the exact counts of
    uncommon words, and the pairs seen `least` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def done() -> pa.RecordBatch:
            columns = []
            for side in zip(*held):
                grams, n = np.unique(np.concatenate(side), return_counts=True)
                edges = np.searchsorted(segment_of(grams, segments), np.arange(segments + 1))
                spans = list(zip(edges[:-1], edges[1:]))
                # Grams are sorted, so the steps between them are smaller numbers.
                columns.append(pa.array([packed(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()))
                columns.append(pa.array([packed(n[a:b].astype(np.uint32)) for a, b in spans], pa.binary()))
            held.clear()
            return pa.record_batch([pa.array(np.arange(segments, dtype=np.int32)), *columns], ["segment", "pairs", "pair_counts", "words", "word_counts"])

        for batch in batches:
            for _, _, data, offsets in groups(batch.column("text")):
                own, _ = tokens(data, offsets)
                known = look_up(*common.value, own) > 0
                held.append((pairs(own, known), own[~known]))
                if sum(len(x) for x, _ in held) > CHUNK:
                    yield done()
        if held:
            yield done()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def done() -> pa.RecordBatch:
            (both, n), (words, n_words) = (
                _summed(np.concatenate([np.cumsum(unpacked(r[k], np.uint64), dtype=np.uint64) for r in held]), np.concatenate([unpacked(r[c], np.uint32) for r in held]).astype(np.int64))
                for k, c in (("pairs", "pair_counts"), ("words", "word_counts"))
            )
            often = n >= least
            parts = (build_filter(both & LOW, n), words, n_words, both[often], n[often])
            held.clear()
            return pa.record_batch([pa.array([now], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], ["segment", "bits", "words", "word_counts", "pairs", "pair_counts"])

        for segment, row in _rows(batches):
            if held and segment != now:
                yield done()
            now = segment
            held.append(row)
        if held:
            yield done()

    parts = learnt.mapInArrow(count, "segment int, pairs binary, pair_counts binary, words binary, word_counts binary")
    built = "segment int, bits binary, words binary, word_counts binary, pairs binary, pair_counts binary"
    return parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(build, built)


def scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, n_tokens, n_known, train_tokens, base_score, score) of each row of docs, learnt from training.

    Scores are log10 probabilities of all words and the end: base_score by exact add-one frequencies of single words,
    score by the word before, with the filter's counts. Null and empty texts have the end alone. Rows equal in id and
    text are one document.
    """
    spark = docs.sparkSession
    learnt = training.select(F.col(text_col).alias("text"))
    counts = _counted(learnt).checkpoint()
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    segments, base = total // SEGMENT_WORDS + 1, float(total + distinct + 1)
    is_common = (F.col("n") >= _threshold(counts, COMMON)) | (F.col("gram") == int(END))
    common = spark.sparkContext.broadcast(_sorted(counts.where(is_common).select("gram", "n")))
    # No more than COMMON pairs can have so large a share of all.
    table = pair_segments(learnt, common, segments, max(total / COMMON, 2)).checkpoint()
    often = [(np.frombuffer(r.pairs, np.uint64), np.frombuffer(r.pair_counts, np.int64)) for r in table.select("pairs", "pair_counts").collect()]
    often = _summed(*(np.concatenate(x) for x in zip(*often))) if often else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    frequent = spark.sparkContext.broadcast((often[0], as_stored(often[1])))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_part(F.col(text_col)).alias("part"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sums = ["n_tokens", "n_known", "base_score", "score"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each run of documents a row with what is known of them here, and one for each segment with the pairs to look up there.

        A pair comes with the count of its second word, or with that word's hash if it is uncommon. Documents go by
        their place in the run. A run's number is made of the task and what it has put out, so rows must come in the
        same order if a task is repeated, as those of files do.
        """
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            known_here: list[np.ndarray] = []
            since = 0

            def done(end: int) -> Iterator[pa.RecordBatch]:
                nonlocal run, since
                sums = np.concatenate(known_here, axis=1)
                lists = (pa.ListArray.from_arrays(pa.array([0, end - since], pa.int32()), batch.column(c).slice(since, end - since)) for c in ("doc_id", "part"))
                home = [pa.array([run % segments], pa.int32()), pa.array([3], pa.int32()), pa.array([run], pa.int64()), *lists]
                yield pa.record_batch([*home, *(pa.array([x], pa.binary()) for x in (None, None, sums.tobytes(), None))], names)
                doc, grams, words, counts = (np.concatenate(x) for x in zip(*held))
                # Uncommon words follow the common ones of their segment.
                place = (segment_of(grams, segments) * np.uint64(2) + (words != 0)).astype(np.min_scalar_type(2 * segments))
                order = np.argsort(place, kind="stable")
                place, doc, grams, words, counts = (x[order] for x in (place, doc - since, grams, words, counts))
                new_place = np.concatenate([[True], place[1:] != place[:-1]])[: len(place)]
                starts = np.flatnonzero(new_place | np.concatenate([[True], doc[1:] != doc[:-1]])[: len(place)])
                edges = np.append(np.flatnonzero(new_place), len(place))
                lengths, docs_here = np.diff(np.append(starts, len(place))).astype(np.uint32), doc[starts].astype(np.uint32)
                inside = np.searchsorted(starts, edges)
                spans, of_docs = list(zip(edges[:-1].tolist(), edges[1:].tolist())), list(zip(inside[:-1].tolist(), inside[1:].tolist()))
                uncommon = place[edges[:-1]] % 2 == 1
                columns = [
                    [packed(np.diff(docs_here[a:b], prepend=np.uint32(0))) for a, b in of_docs],
                    [packed(lengths[a:b]) for a, b in of_docs],
                    [grams[a:b].astype(np.uint32).tobytes() for a, b in spans],
                    [words[a:b].tobytes() if rare else packed(counts[a:b]) for (a, b), rare in zip(spans, uncommon)],
                ]
                yield pa.record_batch(
                    [
                        pa.array((place[edges[:-1]] // 2).astype(np.int32)), pa.array(1 + uncommon.astype(np.int32)), pa.array(np.full(len(spans), run)),
                        *(pa.nulls(len(spans), pa.list_(batch.column(c).type)) for c in ("doc_id", "part")), *(pa.array(c, pa.binary()) for c in columns),
                    ],
                    names,
                )
                held.clear()
                known_here.clear()
                run, since = run + 1, end

            for begin, end, data, offsets in groups(batch.column("text")):
                own, first = tokens(data, offsets)
                n_docs, row = end - begin, np.repeat(np.arange(end - begin), np.diff(first))
                words, at = np.unique(own, return_inverse=True)
                exact = look_up(*common.value, words)
                known, share = (exact > 0)[at], (exact + 1) / base
                both = pairs(own, known)
                seen = look_up(*frequent.value, both) * known
                here = seen > 0
                # Each word stands once before another one, the end before the first.
                logs = np.where(known, -np.log10(exact + PRIOR)[at], 0)
                logs[here] += np.log10(seen[here] + PRIOR * share[at[here]])
                known_here.append(np.stack([np.diff(first), *(np.bincount(row, w, n_docs) for w in (known, np.where(known, np.log10(share)[at], 0), logs))]).astype(np.float64))
                left = ~here
                held.append((row[left] + begin, both[left], np.where(known, np.uint64(0), own)[left], exact[at[left]]))
                if sum(len(x[0]) for x in held) > LOOKED_UP:
                    yield from done(end)
            if held:
                yield from done(len(batch))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by segment, its part of the table first. Each other row gives one row, however many documents it has."""
        now, bits, exact = None, np.zeros(1, np.uint8), (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for segment, row in _rows(batches):
            if segment != now:
                now, bits, exact = segment, np.zeros(1, np.uint8), (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            step, grams = row["step"].as_py(), row["grams"]
            if step == 0:
                bits, exact = _array(grams, np.uint8), (_array(row["words"], np.uint64), _array(row["sizes"], np.int64))
                continue
            if step == 3:
                found = grams.as_py()
            else:
                sizes, seen = unpacked(row["sizes"], np.uint32).astype(np.int64), stored_counts(bits, _array(grams, np.uint32).astype(np.uint64))
                starts = np.cumsum(sizes) - sizes
                if step == 1:
                    share = ((unpacked(row["words"], np.int64) + 1) / base).astype(np.float32)
                    found = np.add.reduceat(np.log10(seen + PRIOR * share), starts).tobytes()
                else:
                    n = look_up(*exact, _array(row["words"], np.uint64))
                    share = (n + 1) / base
                    logs = np.log10(seen + PRIOR * share) - np.log10(n + PRIOR)
                    found = np.stack([np.add.reduceat(x, starts) for x in ((n > 0).astype(float), np.log10(share), logs)]).tobytes()
            same = ["run", "doc_id", "part", "docs"]
            yield pa.record_batch([*(pa.array([row[c]], row[c].type) if row[c].is_valid else pa.nulls(1, row[c].type) for c in same), pa.array([found], pa.binary())], [*same, "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by run, its documents first; the others have the last ones of their sums."""
        ids = parts = total = None

        def done() -> pa.RecordBatch:
            return pa.record_batch([ids, parts, *(pa.array(x).cast(t) for x, t in zip(total, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))], ["doc_id", "part", *sums])

        for _, row in _rows(batches, "run"):
            found = _array(row["sums"], np.float64)
            if not row["docs"].is_valid:
                if total is not None:
                    yield done()
                ids, parts, total = row["doc_id"].values, row["part"].values, found.reshape(4, -1).copy()
            else:
                at = np.cumsum(unpacked(row["docs"], np.uint32))
                found = found.reshape(-1, len(at))
                total[4 - len(found) :, at] += found
        if total is not None:
            yield done()

    names = ["segment", "step", "run", "doc_id", "part", "docs", "sizes", "grams", "words"]
    asked = rows.mapInArrow(ask, f"segment int, step int, run long, doc_id array<{kind}>, part array<int>, docs binary, sizes binary, grams binary, words binary")
    known = table.select(
        "segment", F.lit(0).alias("step"), F.lit(None).cast("long").alias("run"), F.lit(None).cast(f"array<{kind}>").alias("doc_id"), F.lit(None).cast("array<int>").alias("part"),
        F.lit(None).cast("binary").alias("docs"), F.col("word_counts").alias("sizes"), F.col("bits").alias("grams"), "words",
    )
    looked_up = known.union(asked).repartition("segment").sortWithinPartitions("segment", "step").mapInArrow(answer, f"run long, doc_id array<{kind}>, part array<int>, docs binary, sums binary")
    answered = looked_up.repartition("run").sortWithinPartitions("run", F.col("docs").isNotNull()).mapInArrow(add_up, f"doc_id {kind}, part int, n_tokens long, n_known long, base_score double, score double")
    found = answered.groupBy("doc_id", "part").agg(*(F.sum(c).alias(c) for c in sums))
    return found.select("doc_id", "part", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def language_scores(spark, folder: str) -> DataFrame:
    """Each document's log10 probability, by a model learnt from six sevenths of all documents."""
    docs, out = read_table(spark, folder, "documents"), held_out(F.col("doc_id"), 7, 2)
    found = scores(docs, docs.where(~out))
    return found.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
