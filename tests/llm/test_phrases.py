"""Collocations against plain Python, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from plover.llm import bitmaps, phrases

COLUMNS = "doc_id long, text string, lang string, phrase string, n long"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows, least: int, longest: int, top: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = []
    for (lang, words), a in candidates.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if not any(l == lang and len(w) > len(words) and 100 * f >= 50 * a and inside(w) for (l, w), f in candidates.items()):
            score, _, left, right = min(cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    words = [w for w in ("".join(rnd.choices("abéZ", k=rnd.randint(1, 4))) for _ in range(60))]
    weights = [1 / (k + 1) for k in range(len(words))]
    make = lambda n: "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in rnd.choices(words, weights, k=n))
    fixed = ["new york city hall", "New  York", "deep sea", "per se per se per se"]
    made = [(f"{make(rnd.randint(0, 60))} {rnd.choice(fixed)} {make(5)}", rnd.choice(["en", "en", "de", None, "und"])) for _ in range(400)]
    return made + [(None, "en"), ("", None), (" ., ", "fr"), ("one two", "fr"), ("na " * 5000, "es"), ("x y z " * 20, "es")] + [("same words here again", "en")] * 150


@pytest.mark.parametrize(("longest", "top", "sample", "held"), [(3, 2000, 0.1, 1 << 21), (3, 7, 0.0, 50), (4, 2000, 0.02, 1 << 21), (2, 50, 1.0, 1000)])
def test_collocations(spark, rows, monkeypatch, longest, top, sample, held):
    """Whatever the sample proposes: nothing at all, some phrases, or all of them."""
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    docs = spark.createDataFrame([(k, t, lang, "x", 1) for k, (t, lang) in enumerate(rows)], COLUMNS).repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, 10, longest, top).collect()))
    right = expected(rows, 10, longest, top)
    assert [r for r in got if r not in right][:3] == [r for r in right if r not in got][:3] == []
    assert len(got) == len(right) > 20


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "a b", None)], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0


def test_rows_of_proposals_do_not_follow_the_texts(spark):
    """A task names its cells in one row for each segment, not in one for each segment and run of texts."""
    rnd = random.Random(5)
    texts = [" ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(20_000)) for _ in range(24)]  # 3.4 MB of made-up words
    docs = spark.createDataFrame([("en", t) for t in texts], "language string, text string").coalesce(1)
    assert phrases._cells(docs, bitmaps.SEGMENT_BITS + 2, 3).count() == 4


def test_cells_add_up_over_rows_of_any_size(spark):
    rng = np.random.default_rng(8)
    cells, size = rng.integers(0, 3 << bitmaps.SEGMENT_BITS, 3_000_000).astype(np.uint64), 3 << bitmaps.SEGMENT_BITS
    cuts = np.split(cells, [5, 6, 900, 2_500_000])
    rows = [(s, bytearray(c)) for run in cuts for b in bitmaps.in_segments(iter([run]), 2) for s, c in zip(*(b.column(k).to_pylist() for k in range(2)))]
    # Rows name a cell twice at most, which is all that matters for a least count of two.
    found = bitmaps.merged(spark.createDataFrame(rows, bitmaps.SEGMENTS), size, 2)
    assert (np.unpackbits(found) == (np.bincount(cells.astype(np.int64), minlength=size) >= 2)).all()
