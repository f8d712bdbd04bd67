"""Aligned tokens of two tokenizers against whole texts encoded at once and aligned in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.llm import alignment
from plover.llm.perfect_hash import PerfectHash

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.random.default_rng(1).choice(2**40, 5000, replace=False).astype(np.uint64)
    hashed = PerfectHash.of(keys)
    assert sorted(hashed.slots(keys)) == list(range(5000))
    again = PerfectHash(hashed.words, hashed.starts)
    assert (again.slots(keys) == hashed.slots(keys)).all()
    assert len(PerfectHash.of(keys[:0]).slots(keys)) == 5000 and (PerfectHash.of(keys[:0]).slots(keys) == -1).all()


@pytest.fixture(scope="module")
def rows(data_dir, spark):
    rnd = random.Random(7)
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(120).collect()]
    pieces = ["a", "  ", "\n", "\t", " ", "é", "日本", "<|endoftext|>", "<s>", "<0x0A>", "'s", "12", ",", "...", " ", " ", "🙂", "é", "\0", "word", "Word", " \n", "\x1c", "ﬁ"]
    odd = ["".join(rnd.choices(pieces, k=rnd.randint(1, 12))) for _ in range(400)]
    odd += [None, "", " ", "\n", "x\n", "\nx", "\n\nx", " x ", "a ▁b", "▁", "日" * 300, "ab" * 20_000, "a\nb", " a\nb", "=-" * 3000 + "x", "a\n b", "\ny\t b", "b\ty\t", "\ny\t"]
    texts = real + odd + ["one text"] * 3
    return list(enumerate(texts)) + [(7000, "twice here"), (7000, "twice here"), (None, "no id")]


@pytest.fixture(scope="module")
def expected(rows):
    tokenizers = alignment.Tokenizers(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    found, holding = [], Counter()
    for doc_id, text in rows:
        groups, whole = [], f" {text or ''}".encode()
        first = tokenizers.first.encode(f" {text}", add_special_tokens=False).ids if text else []
        second = tokenizers.second.encode(text) if text else []
        if b"".join(tokenizers.first_bytes[i] for i in first) == whole == b"".join(tokenizers.second_bytes[i] for i in second):
            a = b = at = 0
            while a < len(first):
                own, ends = ([], []), [at, at]
                while not own[0] or ends[0] != ends[1]:
                    if ends[0] <= ends[1]:
                        own[0].append(first[a])
                        ends[0] += len(tokenizers.first_bytes[first[a]])
                        a += 1
                    else:
                        own[1].append(second[b])
                        ends[1] += len(tokenizers.second_bytes[second[b]])
                        b += 1
                at = ends[0]
                groups.append(own)
        links = Counter()
        for own in groups:
            for x, n in Counter(own[0]).items():
                for y, m in Counter(own[1]).items():
                    links[x, y] += n * m
        holding.update(links.keys())
        found.append((doc_id, groups, links))
    best = Counter()
    for (x, _), n in holding.items():
        best[x] = max(best[x], n)
    out = []
    for doc_id, groups, links in found:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        n_best = sum(n for pair, n in links.items() if holding[pair] == best[pair[0]])
        total = sum(n * holding[pair] for pair, n in links.items())
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()), n_best, total, text))
    return sorted(out, key=repr)


@pytest.mark.parametrize("small", [False, True])
def test_aligned_texts(spark, rows, expected, monkeypatch, small):
    """Also where counts are looked up slice by slice and words are forgotten."""
    if small:
        for name, value in (("MOST_BROADCAST", 5000), ("MOST_WORDS", 100), ("GROUP_BYTES", 3000), ("HELD_PAIRS", 1000)):
            monkeypatch.setattr(alignment, name, value)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_a int, groups string").repartition(4)
    got = alignment.alignments(docs, *FILES).collect()
    got = sorted(map(tuple, got), key=repr)
    assert len(got) == len(expected)
    assert [r for r in got if r not in expected][:3] == []


def test_links_of_large_groups_are_counted(rows, monkeypatch):
    tokenizers = alignment.Tokenizers(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    words = [f" {t}" for _, t in rows if t][:300]

    def links() -> Counter:
        found, own = alignment.Aligned(tokenizers, words, together=False), Counter()
        for word, pair, n in zip(found.word.tolist(), found.pairs.tolist(), found.times.tolist()):
            own[word, pair] += n
        assert (np.diff(found.word) >= 0).all() and (np.bincount(found.word, minlength=len(words)) == found.linked).all()
        return own

    listed = links()
    monkeypatch.setattr(alignment, "LISTED_LINKS", 2)
    assert links() == listed


def test_words_met_often_are_not_encoded_again():
    tokenizers = alignment.Tokenizers(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    encoded = []

    def describe(a: alignment.Aligned) -> dict:
        encoded.append(len(a.whole))
        return {"whole": a.whole, "linked": a.linked, "pairs": a.pairs, "groups": a.as_text(alignment.id_names())}

    words = alignment.Words(tokenizers, describe, most=50)
    for k in range(20):
        numbers, _ = words.numbers([f"often met words {' '.join(f'x{k}y{n}' for n in range(20))}"])
        alone = alignment.Words(tokenizers, describe, most=50)
        own, _ = alone.numbers(["often met words"])
        encoded.pop()
        assert [words["groups"][n] for n in numbers[:3]] == [alone["groups"][n] for n in own]
    assert sum(encoded) == 3 + 20 * 20


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.alignments(docs, *FILES).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert alignment.alignments(docs.where("false"), *FILES).count() == 0
