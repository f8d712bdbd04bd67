"""Exact copies of texts, found by compressed radix tries over their whole bytes.

Texts are compared without white space. Each partition first puts its own texts into a trie, so that copies
leave it as one row with their number. These rows are dealt out by length and content hash, and the trie of
each such part joins them up. A terminal node keeps the row that stays, however many copies there are.
A trie that grows too large puts out its largest subtree and goes on without it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import read_table

#: Bytes that don't count when texts are compared: space, and tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text that a trie holds before it puts out a subtree.
HELD_BYTES = 16 << 20
NODE_BYTES = 200
#: Rows of one group are told its owner in so many places, so that no task gets all of a large group.
PLACES = 4096


class Node:
    __slots__ = ("label", "below", "owner")

    def __init__(self, label: bytes, owner: Owner | None = None):
        self.label, self.below, self.owner = label, {}, owner


class Owner:
    """Of equal texts: the longest as written, then the smallest id (null last), how many there are, and their places."""

    __slots__ = ("chars", "id", "n", "places")

    def __init__(self, chars: int, id, n: int, places: set[int]):
        self.chars, self.id, self.n, self.places = chars, id, n, places

    def join(self, other: Owner) -> None:
        smaller = other.id is not None and (self.id is None or other.id < self.id)
        if other.chars > self.chars or other.chars == self.chars and smaller:
            self.chars, self.id = other.chars, other.id
        self.n += other.n
        self.places |= other.places


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of label stand in text from `at` on; the first one does."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings with an owner each; an edge holds all bytes up to the next branch."""

    def __init__(self):
        self.root = Node(b"")
        self.held: Counter[int] = Counter()  # bytes by the first one of their strings

    def add(self, text: bytes, owner: Owner) -> None:
        node, at = self.root, 0
        while at < len(text):
            below = node.below.get(text[at])
            if below is None:
                node.below[text[at]] = Node(text[at:], owner)
                self.held[text[0]] += len(text) - at + NODE_BYTES
                return
            if not text.startswith(below.label, at):
                same = _shared(below.label, text, at)
                branch = Node(below.label[:same])
                below.label = below.label[same:]
                branch.below[below.label[0]] = below
                node.below[text[at]] = below = branch
                self.held[text[0]] += NODE_BYTES
            node, at = below, at + len(below.label)
        if node.owner is None:
            node.owner = owner
        else:
            node.owner.join(owner)

    def take_subtree(self) -> Iterator[tuple[bytes, Owner]]:
        """Take out the strings that begin with the byte under which most is held."""
        first = max(self.held, key=self.held.get)
        del self.held[first]
        return self._strings(self.root.below.pop(first))

    def take_all(self) -> Iterator[tuple[bytes, Owner]]:
        root, self.root = self.root, Node(b"")
        self.held.clear()
        return self._strings(root)

    @staticmethod
    def _strings(node: Node) -> Iterator[tuple[bytes, Owner]]:
        waiting = [(b"", node)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.owner is not None:
                yield text, node.owner
            waiting.extend((text, n) for n in node.below.values())


def _batches(found: Iterator[tuple[bytes, Owner]], id_type: pa.DataType, texts: bool) -> Iterator[pa.RecordBatch]:
    """Owners as rows, a few megabytes at a time, with their texts or only with the hashes of these."""

    def batch() -> pa.RecordBatch:
        names = ["length", "hash", "text"] if texts else ["digest"]
        types = [pa.int32(), pa.int64(), pa.binary()] if texts else [pa.binary()]
        types += [pa.int32(), id_type, pa.int64(), pa.list_(pa.int32())]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*names, "chars", "owner", "n", "places"])

    rows, size = [], 0
    for text, owner in found:
        digest = hashlib.sha256(text).digest()
        key = (len(text), int.from_bytes(digest[:8], "little", signed=True), text) if texts else (digest,)
        rows.append((*key, owner.chars, owner.id, owner.n, list(owner.places)))
        size += len(text) if texts else 8 * len(owner.places)
        if size > 4 << 20 or len(rows) == 10_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _facts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, version, chars, place, text): version tells texts as written apart."""
    doc_id, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    version = F.xxhash64(text)
    place = F.pmod(F.xxhash64(doc_id, version), F.lit(PLACES)).cast("int")
    return docs.select(doc_id.alias("doc_id"), version.alias("version"), F.char_length(text).alias("chars"), place.alias("place"), text.cast("binary").alias("text"))


def owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(digest, chars, owner, n, places) of each text that two or more rows have: which row stays, and where its copies look."""
    facts = _facts(docs, id_col, text_col).drop("version")
    kind = facts.schema["doc_id"].dataType.simpleString()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, id_type = Trie(), None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, chars, place, text in zip(*batch.columns):
                trie.add(text.as_py().translate(None, BLANKS), Owner(chars.as_py(), doc_id.as_py(), 1, {place.as_py()}))
                while trie.held.total() > HELD_BYTES:
                    yield from _batches(trie.take_subtree(), id_type, texts=True)
        if id_type is not None:
            yield from _batches(trie.take_all(), id_type, texts=True)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by length and hash: when these change, no text in the trie comes again."""
        trie, last, id_type = Trie(), None, None
        repeated = lambda: ((text, owner) for text, owner in trie.take_all() if owner.n > 1)
        for batch in batches:
            id_type = batch.column("owner").type
            for length, content, text, *owner in zip(*batch.columns):
                key = length.as_py(), content.as_py()
                if key != last and trie.held.total() > HELD_BYTES:
                    yield from _batches(repeated(), id_type, texts=False)
                last = key
                chars, doc_id, n, places = (v.as_py() for v in owner)
                trie.add(text.as_py(), Owner(chars, doc_id, n, set(places)))
        if id_type is not None:
            yield from _batches(repeated(), id_type, texts=False)

    found = f"chars int, owner {kind}, n long, places array<int>"
    parts = facts.mapInArrow(combine, f"length int, hash long, text binary, {found}")
    return parts.repartition("length", "hash").sortWithinPartitions("length", "hash").mapInArrow(join_up, f"digest binary, {found}")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, version, keep_id, group_size, kept, text_sha256) for each row of docs.

    Texts are equal if they are without white space; null counts as empty, and empty texts are copies of each other.
    Of equal texts the one with most characters as written stays, of these the one with the smallest id, null last.
    Rows equal in id and text stay or go together. version is the 64-bit hash of the text as written.
    """
    facts = _facts(docs, id_col, text_col)
    kind = facts.schema["doc_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(text.as_py().translate(None, BLANKS)).digest() for text in batch.column("text")]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.binary())], [*batch.schema.names[:-1], "digest"])

    rows = facts.mapInArrow(digests, f"doc_id {kind}, version long, chars int, place int, digest binary")
    groups = owners(docs, id_col, text_col).select("digest", F.col("chars").alias("most"), "owner", "n", F.explode("places").alias("place"))
    stays = F.col("n").isNull() | (F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("chars") == F.col("most")))
    return rows.join(groups, ["digest", "place"], "left").select(
        "doc_id",
        "version",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("owner")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        stays.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the rows that exact_copies() lets go."""
    gone = exact_copies(docs, id_col, text_col).where("not kept").select("doc_id", "version").distinct()
    same = docs[id_col].eqNullSafe(gone["doc_id"]) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == gone["version"])
    return docs.join(gone, same, "left_anti")


def copy_groups(spark, folder: str) -> DataFrame:
    """For each document the one that stays of its equal texts, and how many there are."""
    return exact_copies(read_table(spark, folder, "documents")).drop("version")
