"""Exact copies against plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from plover.llm import copies


def plain(text: str | None) -> bytes:
    return (text or "").encode().translate(None, b" \t\n\x0b\x0c\r")


def expected(rows) -> dict:
    groups: dict[bytes, list] = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for doc_id, text in rows:
        group = groups[plain(text)]
        chars, without, best = min(group)
        keep = None if without else best
        stays = doc_id == keep and -len(text or "") == chars
        out.append((doc_id, keep, len(group), stays, hashlib.sha256(plain(text)).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abé", k=3)) for _ in range(20)]
    base = [" ".join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(40)]
    made = [(k, rnd.choice(base).replace(" ", rnd.choice([" ", "  ", "\n", ""]))) for k in range(300)]
    hot = [(1000 + k, "one text\tthat many rows have") for k in range(200)]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (None, "no id"), (None, "noid"), (2003, "no id"), (2004, " "), (2005, base[0] + "x"), (2006, "ab" * 40_000)]
    return made + hot + odd + [(2007, "twice"), (2007, "twice"), (2008, "ab" * 40_000 + "c"), (2009, base[1][:1])]


@pytest.mark.parametrize("held", [copies.HELD_BYTES, 1000, 0])
def test_groups_of_equal_texts(spark, rows, monkeypatch, held):
    """Whatever a trie may hold before it puts out subtrees."""
    monkeypatch.setattr(copies, "HELD_BYTES", held)
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in rows], "doc_id long, text string, n int, digest string").repartition(5)
    got = copies.exact_copies(docs).drop("version").collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_rows_that_stay(spark, rows):
    docs = spark.createDataFrame([(str(i) if i is not None else None, t, 1) for i, t in rows], "key string, body string, owner int").repartition(3)
    kept = copies.without_copies(docs, "key", "body")
    assert kept.columns == docs.columns
    texts = [plain(r.body) for r in kept.collect()]
    assert set(texts) == {plain(t) for _, t in rows}
    assert len(texts) == len(set(texts)) + 1  # the row that is there twice


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert copies.exact_copies(docs).count() == 0 and copies.without_copies(docs).count() == 0


def test_trie_keeps_every_string():
    rnd, trie = random.Random(5), copies.Trie()
    texts = [bytes(rnd.choices(b"ab", k=rnd.randint(0, 12))) for _ in range(2000)]
    for k, text in enumerate(texts):
        trie.add(text, copies.Owner(len(text), k, 1, {k}))
    taken = list(trie.take_subtree()) + list(trie.take_all())
    assert {t: o.n for t, o in taken} == {t: texts.count(t) for t in texts} and len(taken) == len(set(texts))
    assert all(o.id == texts.index(t) for t, o in taken)
