"""Phrases whose words stand together more often than chance would have it, in each language.

A phrase can only be frequent if every shorter phrase in it is. A sample of the texts proposes which phrases are
frequent. The first full pass counts all phrases that these allow: the proposed ones and those just beyond them,
of which only the shorter phrases were proposed. Where one of the latter turns out to be frequent, it allows longer
phrases that nobody counted; another pass counts these, and so on until no frequent phrase is new. So counts are
exact whatever the sample holds. Proposals are bits by hash, and once set a bit stays: each pass counts what the bits
allow now and didn't allow before, so each phrase is counted in one pass alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.bitmaps import SEGMENT_BITS, SEGMENTS, in_segments, is_set, merged
from plover.llm.rows import read_table
from plover.llm.texts import BYTE_VALUES, groups, mix, ranges, span_hashes, word_bounds

#: Share of the rows that propose phrases, and how often one must be among them.
SAMPLE, SAMPLE_COUNT = 0.1, 2
#: Bytes that end a piece of text, within which phrases stand, and bytes between words.
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BETWEEN = ENDS | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)
#: Bytes of text for each bit of the proposals, which are broadcast, and the most bits there are, as a power of two. If they
#: fill up, more phrases are counted than need be; the result stays the same.
BIT_TEXT, MOST_BITS = 8, 31
#: Different phrases that a task holds before it puts out their counts.
HELD_PHRASES = 1 << 19
#: Phrases with at least this share of all words as their count are few enough to send to every task.
COMMON = 1e-3
PARTS = 64


class Phrases:
    """The words of a run of texts, and a hash of each phrase that starts at a word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, language: np.ndarray, longest: int):
        """language has a hash for each text."""
        self.data = LOWER[data]
        self.starts, self.ends, first = word_bounds(self.data, offsets, BETWEEN)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        piece = np.cumsum(ENDS[self.data])[self.starts] + self.text if len(self.starts) else self.text
        word = mix(span_hashes(BYTE_VALUES[self.data], self.starts, self.ends) + language[self.text])
        #: By length, from one word on: the hash of the phrase at each word, and whether it lies within one piece.
        self.hashes, self.whole, run = [], [], word
        for k in range(longest):
            if k:
                run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[k:]
            self.hashes.append(mix(run + np.uint64(k)))
            self.whole.append(piece[: len(run)] == piece[k:])

    def written(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of so many words at the given words, one space between words."""
        sizes = [self.ends[at + k] - self.starts[at + k] for k in range(length)]
        ends = np.cumsum(sum(sizes) + length - 1)
        out = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
        place = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        for k, size in enumerate(sizes):
            out[ranges(place, size)] = self.data[ranges(self.starts[at + k], size)]
            place = place + size + 1
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _language_hashes(column: pa.Array) -> np.ndarray:
    data = pa.chunked_array([column.cast(pa.large_binary())])
    out = [span_hashes(BYTE_VALUES[bytes_], offsets[:-1], offsets[1:]) for chunk in data.chunks for _, _, bytes_, offsets in groups(chunk)]
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _allowed(phrases: Phrases, length: int, proposed: np.ndarray | None, bits: int) -> np.ndarray:
    """Whether both phrases that are a word shorter are proposed, for each phrase of this length; single words always are allowed."""
    if length == 1:
        return np.full(len(phrases.starts), proposed is not None)
    if proposed is None:
        return np.zeros(len(phrases.hashes[length - 1]), bool)
    shorter = is_set(proposed, phrases.hashes[length - 2] >> np.uint64(64 - bits))
    return shorter[:-1] & shorter[1:]


def _cells(docs: DataFrame, bits: int, longest: int) -> DataFrame:
    """The bit of each phrase in (language, text) rows that is shorter than the longest ones."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            language = _language_hashes(batch.column("language"))
            for begin, end, data, offsets in groups(batch.column("text")):
                found = Phrases(data, offsets, language[begin:end], longest - 1)
                own = [h[w] >> np.uint64(64 - bits) for h, w in zip(found.hashes, found.whole)]
                yield np.concatenate(own)

    return docs.select("language", "text").mapInArrow(lambda batches: in_segments(cells(batches), SAMPLE_COUNT), SEGMENTS)


def _counted(docs: DataFrame, proposed, before, bits: int, longest: int) -> DataFrame:
    """(language, phrase, n) of what is allowed by the proposals now and wasn't before; '' has the number of all words in the first pass."""

    def joined(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Equal phrases of several runs as one row, in small batches."""
        hashes, counts = (np.concatenate([h[k] for h in held]) for k in (0, 1))
        language, phrase = (pa.concat_arrays([h[k] for h in held]) for k in (2, 3))
        held.clear()
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(which, counts, len(first)).astype(np.int64)
        for k in range(0, len(first), 1 << 16):
            own = pa.array(first[k : k + (1 << 16)])
            yield pa.record_batch([language.take(own), phrase.take(own).cast(pa.string()), total[k : k + (1 << 16)]], ["language", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        now, old = proposed.value, before.value if before else None
        for batch in batches:
            names, language = batch.column("language"), _language_hashes(batch.column("language"))
            n_words = []
            for begin, end, data, offsets in groups(batch.column("text")):
                found = Phrases(data, offsets, language[begin:end], longest)
                n_words.append(np.bincount(found.text, minlength=end - begin))
                for k in range(1, longest + 1):
                    if len(found.hashes[k - 1]) == 0:
                        continue
                    at = np.flatnonzero(found.whole[k - 1] & _allowed(found, k, now, bits) & ~_allowed(found, k, old, bits))
                    hashes, first, n = np.unique(found.hashes[k - 1][at], return_index=True, return_counts=True)
                    at = at[first]
                    held.append((hashes, n, names.take(pa.array(found.text[at] + begin)), found.written(at, k)))
                if sum(len(h[0]) for h in held) > HELD_PHRASES:
                    yield from joined(held)
            if old is None and n_words:
                yield pa.record_batch([names, pa.array([""] * len(names)), np.concatenate(n_words).astype(np.int64)], ["language", "phrase", "n"])
        if held:
            yield from joined(held)

    rows = docs.select("language", "text").mapInArrow(count, "language string, phrase string, n long")
    return rows.groupBy("language", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(language, phrase, n) of every phrase of up to `longest` words that stands `least` times or more in its language.

    The phrase '' has the number of all words of the language, however few. Null languages count as `und`, null texts have no words.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("language"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip((size // BIT_TEXT).bit_length(), SEGMENT_BITS, MOST_BITS))
    proposed = merged(_cells(docs.sample(SAMPLE, seed=1), bits, longest), 1 << bits, SAMPLE_COUNT)
    passes, before = [], None
    while True:
        now = spark.sparkContext.broadcast(proposed)
        counted = _counted(docs, now, before, bits, longest).where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()
        passes.append(counted)
        frequent = counted.where(F.col("phrase") != "").select("language", F.col("phrase").alias("text"))
        # Words after the first pass and phrases of the greatest length can't allow anything new.
        found = merged(_whole_phrases(frequent, bits, longest), 1 << bits, 1)
        if not (found & ~proposed).any():
            return reduce(DataFrame.unionByName, passes)
        proposed, before = proposed | found, now


def _whole_phrases(frequent: DataFrame, bits: int, longest: int) -> DataFrame:
    """The bits of frequent phrases themselves, without the shorter ones in them; those of full length have none."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            language = _language_hashes(batch.column("language"))
            for begin, end, data, offsets in groups(batch.column("text")):
                found = Phrases(data, offsets, language[begin:end], longest)
                first, n = np.unique(found.text, return_index=True, return_counts=True)[1:]
                own = [found.hashes[k - 1][first[n == k]] >> np.uint64(64 - bits) for k in range(1, longest) if (n == k).any()]
                if own:
                    yield np.concatenate(own)

    return frequent.mapInArrow(lambda batches: in_segments(cells(batches), 1), SEGMENTS)


def _with_count(rows: DataFrame, counts: DataFrame, common: DataFrame, part: str, name: str) -> DataFrame:
    """rows with the count of the phrase in column `part`, which is among the counted ones.

    Rows of a common phrase stay where they are, as its count comes to them. What is left has no large groups: a phrase is
    the beginning or end of at most as many frequent phrases as its count.
    """
    renamed = lambda c: c.select("language", F.col("phrase").alias(part), F.col("n").alias(name))
    found = rows.join(F.broadcast(renamed(common)), ["language", part], "left")
    others = found.where(F.col(name).isNull()).drop(name).join(renamed(counts), ["language", part])
    return found.where(F.col(name).isNotNull()).unionByName(others)


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of two words or more.

    a is the phrase's count and n the number of words in its language. Cut in two, with l and r the counts of the parts, a
    phrase scores 1000000 * a * a / (l * r), rounded down; the cut with the lowest score counts, the first of equal ones. A phrase
    that stands in a longer one for half of its count or more is left out. Texts are read in lower case, and phrases don't
    reach over punctuation or line ends.
    """
    found = frequent_phrases(docs, least, longest, text_col, lang_col)
    totals = found.where("phrase = ''").groupBy("language").agg(F.sum("n").alias("words"))
    counts = found.where("phrase != ''")
    n_words = totals.agg(F.sum("words")).first()[0] or 0
    common = counts.where(F.col("n") >= max(least, COMMON * n_words))  # at most longest / COMMON rows
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)

    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("language", "phrase", F.col("n").alias("a"), "cut", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    cuts = _with_count(_with_count(cuts, counts, common, "left", "l"), counts, common, "right", "r")
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}  # products have up to 38 digits
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    best = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = phrases.where(F.size("words") > 2).select("language", F.col("n").alias("longer"), "words")
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    inner = inner.select("language", "longer", F.explode(spans).alias("phrase")).groupBy("language", "phrase").agg(F.max("longer").alias("longer"))
    left = best.join(inner, ["language", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))

    rows = left.select("language", "phrase", "a", "best.score", "best.l", "best.r")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task sorts all phrases of a large one.
    part = Window.partitionBy("language", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).where(F.col("rank") <= top)
    return rows.join(totals, "language").select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
