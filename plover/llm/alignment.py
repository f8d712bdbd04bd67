"""How the tokens of two tokenizers correspond, text by text and over all documents.

Both tokenizers cut a text into tokens. Wherever both end a token at the same byte, a group ends: the tokens of a
group cover the same bytes, and each of its tokens is linked with each one of the other tokenizer. The first pass
counts in how many documents two ids are linked. The distinct pairs get a minimal perfect hash, so that counts are dense
vectors, which are added up in two steps. The second pass aligns the documents again and looks up the counts.

Neither tokenizer joins a word to the white space after it, so a text is aligned word by word. Each worker aligns
a word once and remembers it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, compress, groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.perfect_hash import PerfectHash
from plover.llm.rows import read_table
from plover.llm.texts import mix, ranges

#: A text is cut before white space that stands alone between other characters.
CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Words after which a worker forgets those that it has rarely met.
MOST_WORDS = 700_000
#: Bytes of text taken together, and pairs that a task counts before it puts them out.
GROUP_BYTES, HELD_PAIRS = 1 << 20, 1 << 22
#: Ids of both tokenizers have at most so many bits; a pair of them is one number of twice as many.
ID_BITS = 16
#: Pairs are dealt out by their hash into so many segments, each with a perfect hash of its own.
SEGMENT_BITS = 8
#: Sums are formed in so many branches of each segment first.
BRANCHES = 8
#: Counts are broadcast up to so many bytes. If there are more, documents are looked up in so many parts of them in turn.
MOST_BROADCAST = 256 << 20
#: Links of a group beyond which equal ones are counted in place of being listed.
LISTED_LINKS = 1 << 12


def _byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: itself, or the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers: ids of texts that begin with white space, and the bytes of each id."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has a core of its own
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        alphabet = _byte_alphabet()
        special = {t["id"] for t in json.loads(byte_level)["added_tokens"]}
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = token.encode() if i in special else bytes(alphabet[c] for c in token)
        self.second = SentencePieceProcessor(model_proto=pieces)
        ids = range(self.second.get_piece_size())
        as_text = lambda i: self.second.id_to_piece(i).replace("▁", " ").encode()
        self.second_bytes = [bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i) else as_text(i) for i in ids]
        self.sizes = [np.array([len(b) for b in table], np.int64) for table in (self.first_bytes, self.second_bytes)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both for a text that begins with a space, which the second tokenizer adds by itself."""
        first = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(first, np.int64), np.array(self.second.encode(text[1:]), np.int64)

    def same_bytes(self, text: str, first: np.ndarray, second: np.ndarray) -> bool:
        """Whether the tokens of both join up to the text."""
        whole = text.encode()
        joined = (b"".join(map(table.__getitem__, ids.tolist())) for table, ids in ((self.first_bytes, first), (self.second_bytes, second)))
        return all(whole == own for own in joined)


class Aligned:
    """Words with their tokens, as arrays: for each word how many there are of what, and all links one after the other.

    A word whose tokens don't join up to it has no tokens and isn't `whole`.
    """

    def __init__(self, tokenizers: Tokenizers, words: list[str], together: bool):
        """together: the words may be encoded as one text, as each begins with white space and ends without."""
        sizes, ok = np.array([len(w.encode()) for w in words], np.int64), np.ones(len(words), bool)
        text = "".join(words)
        first, second = tokenizers.encode(text) if together and text.startswith(" ") else (np.zeros(0, np.int64),) * 2
        if not len(first) or not tokenizers.same_bytes(text, first, second):
            firsts, seconds = [], []
            for k, word in enumerate(words):
                a, b = tokenizers.encode(word if word[0] == " " else f" .{word}")
                if word[0] != " ":  # without the word in front, which stood there for the second tokenizer
                    a, b = (ids[np.searchsorted(np.cumsum(size[ids]), 2, "right") :] for ids, size in zip((a, b), tokenizers.sizes))
                ok[k] = tokenizers.same_bytes(word, a, b)
                firsts.append(a if ok[k] else a[:0])
                seconds.append(b if ok[k] else b[:0])
            first, second = np.concatenate(firsts), np.concatenate(seconds)
            sizes = np.where(ok, sizes, 0)
        self.whole, self.first, self.second = ok, first, second
        word_ends = np.cumsum(sizes)
        ends = [np.cumsum(size[ids]) for size, ids in zip(tokenizers.sizes, (first, second))]
        group_ends = np.intersect1d(*ends, assume_unique=True)
        self.group = [np.searchsorted(group_ends, e) for e in ends]
        word_of = lambda e: np.searchsorted(word_ends, e)
        count = lambda e: np.bincount(word_of(e), minlength=len(words))
        self.n_first, self.n_second, self.n_groups = count(ends[0]), count(ends[1]), count(group_ends)
        self._link(len(group_ends), word_of(group_ends), len(words))

    def _link(self, n_groups: int, word_of: np.ndarray, n_words: int) -> None:
        """pairs has an id of each in one number, times how often they are linked in the word; linked says how many each word has."""
        in_first, in_second = (np.bincount(g, minlength=n_groups) for g in self.group)
        starts = np.cumsum(in_second) - in_second
        listed = in_first * in_second <= LISTED_LINKS
        own = self.group[0][listed[self.group[0]]]
        n = in_second[own]
        pairs = [np.repeat(self.first[listed[self.group[0]]], n) << ID_BITS | self.second[ranges(starts[own], n)]]
        words, times = [np.repeat(word_of[own], n)], [np.ones(len(pairs[0]), np.int64)]
        first_starts = np.cumsum(in_first) - in_first
        for g in np.flatnonzero(~listed):
            (a, n_a), (b, n_b) = (np.unique(ids[s[g] : s[g] + m[g]], return_counts=True) for ids, s, m in ((self.first, first_starts, in_first), (self.second, starts, in_second)))
            pairs.append((a[:, None] << ID_BITS | b).ravel())
            times.append((n_a[:, None] * n_b).ravel())
            words.append(np.full(len(pairs[-1]), word_of[g]))
        words = np.concatenate(words)
        order = np.argsort(words, kind="stable") if len(pairs) > 1 else slice(None)
        self.word, self.pairs, self.times = words[order], np.concatenate(pairs)[order], np.concatenate(times)[order]
        self.linked = np.bincount(words, minlength=n_words)

    def as_text(self, names: list[str]) -> list[str]:
        """Each word's groups, every one after a semicolon: ids of the first, a bar, ids of the second."""
        new = [np.diff(g, prepend=-1) != 0 for g in self.group]
        # A token stands after its own kind's earlier ones and after all of the other kind in earlier groups.
        at_first = np.arange(len(self.first)) + np.searchsorted(self.group[1], self.group[0])
        at_second = np.arange(len(self.second)) + np.searchsorted(self.group[0], self.group[1], "right")
        tokens = np.empty(len(self.first) + len(self.second), np.int64)
        tokens[at_first] = self.first + (new[0] << ID_BITS)
        tokens[at_second] = self.second + (np.where(new[1], 2, 0) << ID_BITS)
        tokens = list(map(names.__getitem__, tokens.tolist()))
        ends = np.cumsum(self.n_first + self.n_second).tolist()
        return ["".join(tokens[a:b]) for a, b in zip([0, *ends], ends)]


def id_names() -> list[str]:
    """Each id after a comma, after a semicolon and after a bar."""
    return [f"{mark}{i}" for mark in ",;|" for i in range(1 << ID_BITS)]


def _is_word(key: str) -> bool:
    """Whether a part of a text, cut at every space and newline, is one that neither tokenizer joins to its neighbours."""
    word = key.removeprefix("\n")
    return word != "" and word == word.strip()


def _key(part: str) -> str:
    """A part with the white space before it: a word without its space, or anything else behind another space."""
    word = part.removeprefix(" ")
    return word if _is_word(word) and part[:2] != " \n" else f" {part}"


class Words:
    """Known words by number, with the columns that `describe` gives of each; kept by a worker from task to task."""

    _last: tuple[str, Words] | None = None

    def __init__(self, tokenizers: Tokenizers, describe: Callable[[Aligned], dict[str, np.ndarray | list]], most: int):
        self.tokenizers, self.describe, self.most = tokenizers, describe, most
        self.known: dict[str, int] = {}
        self.columns: dict[str, np.ndarray | list] = {}
        self.used: dict[str, int] = {}

    @classmethod
    def shared(cls, job: str, make: Callable[[], Words]) -> Words:
        if cls._last is None or cls._last[0] != job:
            cls._last = (job, make())
        return cls._last[1]

    def forget(self) -> None:
        """Keep only words met in more than one run of texts since the last time, and at most half of all."""
        keep = self["seen"] > max(1, np.median(self["seen"]))
        self.known = {word: k for k, word in enumerate(compress(self.known, keep.tolist()))}
        of_pairs = np.repeat(keep, self["linked"]) if "pairs" in self.columns else keep
        for name in self.columns:
            column = self[name]
            self.columns[name] = list(compress(column, keep.tolist())) if isinstance(column, list) else column[of_pairs if name == "pairs" else keep]
            self.used[name] = len(self.columns[name])
        self.columns["seen"][:] = 0

    def __getitem__(self, name: str) -> np.ndarray | list:
        column = self.columns[name]
        return column if isinstance(column, list) else column[: self.used[name]]

    def _learn(self, keys: list[str], together: bool) -> None:
        # A word stands after its space or newline; other parts have a space before their own white space as a mark.
        words = [k[1:] if k[0] == " " else k if k[0] == "\n" else f" {k}" for k in keys]
        described = self.describe(Aligned(self.tokenizers, words, together)) | {"seen": np.zeros(len(keys), np.int32)}
        for name, new in described.items():
            if isinstance(new, list):
                self.columns.setdefault(name, []).extend(new)
                continue
            used = self.used.get(name, 0)
            column = self.columns.get(name, new[:0])
            if used + len(new) > len(column):
                column = np.concatenate([column[:used], np.zeros(used + 2 * len(new) + 1024, new.dtype)])
            column[used : used + len(new)] = new
            self.columns[name], self.used[name] = column, used + len(new)
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by number, and where each text's begin and end."""
        if len(self.known) > self.most:
            self.forget()
        known = self.known
        parts = pc.split_pattern(pa.array([t.replace("\n", " \n") for t in texts], pa.string()), " ")
        # Each different part is looked up once, however often it stands in the texts.
        coded = parts.values.dictionary_encode()
        keys, code, bounds = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), parts.offsets.to_numpy()
        unknown = [k for k in keys if k not in known]
        others = {k for k in unknown if not _is_word(k)}
        split_again: dict[int, list[str]] = {}
        if others:
            other = np.fromiter((k in others for k in keys), bool, len(keys))[code]
            for text in np.unique(np.searchsorted(bounds, np.flatnonzero(other), "right") - 1).tolist():
                split_again[text] = [_key(part) for part in CUTS.split(f" {texts[text]}")] if texts[text] else []
        new = {k for k in chain(unknown, *split_again.values()) if k not in known and k not in others}
        alone = [k for k in new if k[0] == " " or "▁" in k]  # the second tokenizer writes spaces so
        together = sorted(new.difference(alone), reverse=True)  # words after a space first
        for start in range(0, len(together), 1 << 13):
            self._learn(together[start : start + (1 << 13)], together=True)
        if alone:
            self._learn(alone, together=False)
        number = np.fromiter(map(known.get, keys, repeat(-1)), np.int64, len(keys))
        if known:
            self.columns["seen"][number[number >= 0]] += 1
        found = number[code]
        if not split_again:
            return found, bounds.astype(np.int64)
        each = np.split(found, bounds[1:-1])
        for text, own in split_again.items():
            each[text] = np.array([known[k] for k in own], np.int64)
        return np.concatenate(each), np.cumsum([0, *map(len, each)])


def _texts(column: pa.Array, group_bytes: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts, null as empty, with the number of their first row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // group_bytes
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
    for start, end in zip(edges, edges[1:]):
        yield start, [t or "" for t in column.slice(start, end - start).to_pylist()]


def _whole(words: Words, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Of each text, whether all its words have tokens."""
    return np.diff(np.concatenate([[0], np.cumsum(~words["whole"][numbers])])[bounds]) == 0


def _different(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting takes less time here than the hash table of np.unique."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _segment(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


def _array(value: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def linked_pairs(docs: DataFrame, tokenizers: Callable[[], Tokenizers], text_col: str = "text") -> DataFrame:
    """(segment, branch, pairs, times): in how many documents each pair of ids is linked, part by part."""
    job = uuid.uuid4().hex
    describe = lambda a: {"whole": a.whole, "linked": a.linked, "pairs": a.pairs.astype(np.uint32)}

    def put_out(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        order = np.argsort(segments := _segment(pairs), kind="stable")
        pairs, times, segments = pairs[order].astype(np.uint32), times[order], segments[order]
        edges = np.flatnonzero(np.diff(segments, prepend=-1))
        split = lambda values: pa.array([v.tobytes() for v in np.split(values, edges[1:])], pa.binary())
        branch = np.random.default_rng(int(pairs[0]) + len(pairs)).integers(0, BRANCHES, len(edges), np.int32)
        return pa.record_batch([segments[edges].astype(np.int32), branch, split(pairs), split(times)], ["segment", "branch", "pairs", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = Words.shared(job, lambda: Words(tokenizers(), describe, MOST_WORDS)), []
        for batch in batches:
            for _, texts in _texts(batch.column(0), GROUP_BYTES):
                numbers, bounds = words.numbers(texts)
                if not len(numbers):
                    continue
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                once = _different((text << 32 | numbers)[_whole(words, numbers, bounds)[text]])
                text, numbers = once >> 32, once & 0xFFFFFFFF
                n = words["linked"][numbers]
                starts = np.concatenate([[0], np.cumsum(words["linked"])])[numbers]
                pairs = words["pairs"][ranges(starts, n)].astype(np.int64)
                held.append(_different(np.repeat(text, n) << 32 | pairs) & 0xFFFFFFFF)
                if sum(map(len, held)) > HELD_PAIRS:
                    yield put_out(held)
        if sum(map(len, held)):
            yield put_out(held)

    return docs.select(text_col).mapInArrow(count, "segment int, branch int, pairs binary, times binary")


def pair_counts(parts: DataFrame) -> DataFrame:
    """(segment, words, starts, keys, counts): the perfect hash of a segment's pairs, and by slot the pair and its count."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
        """Rows follow each other by key: each key's rows, one at a time."""
        rows = (dict(zip(b.schema.names, row)) for b in batches for row in zip(*b.columns))
        for key, own in groupby(rows, lambda r: tuple(r[k].as_py() for k in ("segment", "branch") if k in r)):
            yield key, own

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (segment,), rows in segments(batches):
            keys = np.zeros(0, np.uint32)
            for row in rows:
                keys = np.union1d(keys, _array(row["pairs"], np.uint32))
            found = PerfectHash.of(keys.astype(np.uint64))
            by_slot = np.empty_like(keys)
            by_slot[found.slots(keys.astype(np.uint64))] = keys
            yield pa.record_batch([pa.array([segment], pa.int32()), *[pa.array([v.tobytes()]) for v in (found.words, found.starts, by_slot)]], ["segment", "words", "starts", "keys"])

    def add_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of a segment comes before the counts of each of its branches."""
        for (segment, _), rows in segments(batches):
            hashed = next(rows)
            found = PerfectHash(_array(hashed["pairs"], np.uint64), _array(hashed["times"], np.int64))
            counts = np.zeros(found.before[-1], np.int64)
            for row in rows:
                counts[found.slots(_array(row["pairs"], np.uint32).astype(np.uint64))] += _array(row["times"], np.int64)
            yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([counts.tobytes()])], ["segment", "counts"])

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (segment,), rows in segments(batches):
            counts = _array(next(rows)["counts"], np.int64).copy()
            for row in rows:
                counts += _array(row["counts"], np.int64)
            yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([counts.tobytes()])], ["segment", "counts"])

    by_segment = lambda rows: rows.repartition("segment").sortWithinPartitions("segment")
    hashes = by_segment(parts.select("segment", "pairs")).mapInArrow(make, "segment int, words binary, starts binary, keys binary").checkpoint()
    for_branches = hashes.select("segment", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch"), F.col("words").alias("pairs"), F.col("starts").alias("times"), F.lit(0).alias("kind"))
    both = for_branches.unionByName(parts.withColumn("kind", F.lit(1)))
    branches = both.repartition("segment", "branch").sortWithinPartitions("segment", "branch", "kind").mapInArrow(add_pairs, "segment int, counts binary")
    return hashes.join(by_segment(branches).mapInArrow(add_vectors, "segment int, counts binary"), "segment")


class Counts:
    """Looks up pairs in the segments that it has."""

    def __init__(self, rows: list):
        self.segments = {r.segment: (PerfectHash(np.frombuffer(r.words, np.uint64), np.frombuffer(r.starts, np.int64)), np.frombuffer(r.keys, np.uint32), np.frombuffer(r.counts, np.int64)) for r in rows}

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 if it is in none of these segments."""
        different, at = np.unique(pairs, return_inverse=True)
        order = np.argsort(segments := _segment(different), kind="stable")
        found = np.zeros(len(different), np.int64)
        for own in np.split(order, np.flatnonzero(np.diff(segments[order])) + 1):
            if len(own) and (segment := self.segments.get(int(segments[own[0]]))):
                hashed, keys, counts = segment
                slots = hashed.slots(different[own].astype(np.uint64))
                found[own] = np.where((slots >= 0) & (keys[slots] == different[own]), counts[slots], 0)
        return found[at]


def _highest(counted: DataFrame) -> np.ndarray:
    """The highest count of each id of the first tokenizer; there are at most as many rows as ids."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                most = np.zeros(1 << ID_BITS, np.int64)
                np.maximum.at(most, _array(keys, np.uint32) >> ID_BITS, _array(counts, np.int64))
                ids = np.flatnonzero(most)
                yield pa.record_batch([ids, most[ids]], ["id", "most"])

    most = np.zeros(1 << ID_BITS, np.int64)
    for row in counted.select("keys", "counts").mapInArrow(highest, "id long, most long").groupBy("id").agg(F.max("most").alias("most")).collect():
        most[row.id] = row.most
    return most


def alignments(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row of docs.

    byte_level and pieces are the files of the two tokenizers. groups lists the ids as `a1,a2|b1;a3|b2,b3`. The count of
    a link is the number of documents in which its two ids are linked; n_best links have the highest count that their
    first id has anywhere. Null and empty texts, and texts that the tokens don't give back byte by byte, have none of these:
    their numbers are 0 and groups is empty. Repeated rows count as often as they are there.
    """
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    tokenizers = lambda: Tokenizers(*files.value)
    counted = pair_counts(linked_pairs(docs, tokenizers, text_col).checkpoint()).checkpoint()
    highest = _highest(counted)
    sizes = sorted((r.segment, r.size) for r in counted.select("segment", F.expr("octet_length(words) + octet_length(keys) + octet_length(counts)").alias("size")).collect())
    slices, size = [[]], 0
    for segment, own in sizes:
        if size + own > MOST_BROADCAST and slices[-1]:
            slices.append([])
            size = 0
        slices[-1].append(segment)
        size += own
    found = [_looked_up(docs, tokenizers, counted.where(F.col("segment").isin(own)), highest, id_col, text_col) for own in slices]
    if len(found) == 1:
        return found[0].drop("version")
    # Each slice gives every row once. Only the two figures from counts differ between slices.
    same = ["doc_id", "version", "n_a", "n_b", "n_groups", "n_links", "groups"]
    rows = reduce(DataFrame.unionByName, found).groupBy(same).agg(F.count("*").alias("n"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    times = F.col("n") / len(found)
    each = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times.cast("int"))))
    return each.select("doc_id", *same[2:6], *[(F.col(c) / times).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups")


def _looked_up(docs: DataFrame, tokenizers: Callable[[], Tokenizers], counted: DataFrame, highest: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Every row of docs aligned, with what the given segments know of its links."""
    job, known = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast((counted.collect(), highest))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def make() -> Words:
        counts, names, most = Counts(known.value[0]), id_names(), known.value[1]

        def describe(a: Aligned) -> dict:
            found = counts.of(a.pairs)
            best = (found > 0) & (found == most[a.pairs >> ID_BITS])
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values * a.times)])[np.concatenate([[0], np.cumsum(a.linked)])])
            return {"whole": a.whole, "n_a": a.n_first, "n_b": a.n_second, "n_groups": a.n_groups, "n_links": total(1), "n_best": total(best), "count_sum": total(found), "groups": a.as_text(names)}

        return Words(tokenizers(), describe, MOST_WORDS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words.shared(job, make)
        for batch in batches:
            for start, texts in _texts(batch.column("text"), GROUP_BYTES):
                numbers, bounds = words.numbers(texts)
                whole = _whole(words, numbers, bounds) if len(numbers) else np.zeros(len(texts), bool)
                each = [np.diff(np.concatenate([[0], np.cumsum(words[c][numbers])])[bounds]) * whole if len(numbers) else np.zeros(len(texts), np.int64) for c in sums]
                own = [numbers[a:b].tolist() if ok else () for a, b, ok in zip(bounds, bounds[1:], whole)]
                named = words["groups"] if len(numbers) else []
                groups = pa.array(["".join(map(named.__getitem__, n))[1:] for n in own], pa.string())
                yield pa.record_batch([*[c.slice(start, len(texts)) for c in batch.columns[:2]], *each, groups], ["doc_id", "version", *sums, "groups"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(align, f"doc_id {kind}, version long, {', '.join(f'{c} long' for c in sums)}, groups string")


def aligned_documents(spark, folder: str) -> DataFrame:
    """How each document's tokens correspond; TOKENIZER_DIR has both vocabularies."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignments(read_table(spark, folder, "documents"), *files)
    return found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")).drop("groups")
