"""Text operators against plain Python on small rows made up for the test, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from plover.llm import decontamination, embeddings, language_model, licences, packing, rows, simhash, substrings, suffixes, token_files, toxicity

SCHEMA = "doc_id long, text string, start string, words int, part string, n_chars long"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rnd = random.Random(1)
    vocabulary = ["".join(rnd.choices("abcdeéñ", k=rnd.randint(1, 6))) for _ in range(400)]
    make = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    passage, rows = make(45), []
    for k in range(60):
        text = make(rnd.randint(1, 120))
        rows.append((k, f"{text}\n{passage.upper() if k % 7 == 0 else passage}\t{make(9)}" if k % 3 == 0 else text))
    rows += [(100 + k, rows[5][1]) for k in range(4)]  # copies
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "x " * 3000), (204, "...,,"), (205, "na " * 30 + make(30)), (None, make(50)), (None, None)]
    return [*rows, (206, make(25)), (206, make(25)), (207, passage), (207, passage)]  # repeated ids and rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1, "p", None) for i, t in texts], SCHEMA).repartition(3).checkpoint()


def unique(texts):
    """Rows with an id of their own; how those that share one fare is checked apart."""
    counts = Counter(i for i, _ in texts)
    return {i: t or "" for i, t in texts if i is not None and counts[i] == 1}


def test_repeated_words(docs, texts):
    got = {r.id: r for r in substrings.without_repeats(docs, window=6).select(F.col("row.doc_id").alias("id"), "n_words", "n_removed", "kept_text").collect()}
    seen: dict[tuple, int] = {}
    order = sorted({(i is not None, i or 0, t or "") for i, t in texts})
    for known, i, text in order:
        words, gone = text.encode().split(), set()
        for k in range(len(words) - 5):
            window = tuple(words[k : k + 6])
            if window in seen:
                gone.update(range(k, k + 6))
            seen.setdefault(window, i)
        if known and i in unique(texts):
            kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
            assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept), i
    assert substrings.without_repeats(docs, window=6).count() == len(texts)


@pytest.mark.parametrize("large_shard", [16 << 20, 300, 0])
def test_repeated_strings(docs, texts, monkeypatch, large_shard):
    """Whether a shard is searched in one task or dealt out by window."""
    monkeypatch.setattr(suffixes, "LARGE_SHARD", large_shard)
    size = 40
    counts = Counter(t[k : k + size] for t in [(t or "").encode() for _, t in texts] for k in range(len(t) - size + 1))
    rows = suffixes.without_repeated_strings(docs, size).select(F.col("row.doc_id").alias("id"), "n_bytes", "n_removed", "kept").collect()
    got = {r.id: r for r in rows}
    assert len(rows) == len(texts)
    for i, text in unique(texts).items():
        text, gone = text.encode(), set()
        for k in range(len(text) - size + 1):
            if counts[text[k : k + size]] > 1:
                gone.update(range(k, k + size))
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), len(gone), kept), i


def test_benchmark_hits(spark, docs, texts):
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    items = [(1, texts[0][1]), (2, texts[1][1]), (3, "na"), (4, "na na  NA"), (5, None), (None, "x"), (7, ""), (8, texts[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    for i, text in unique(texts).items():
        words, hit, found = word(text), set(), set()
        for item, t in items:
            own = word(t)
            n = min(10, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own and item else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(item)
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(words), len(hit), found), i


def test_near_duplicates(docs, texts):
    def fingerprint(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    own = [(i, fingerprint(t or "")) for i, t in texts]
    group = {f: f for _, f in own}
    for _ in group:  # labels spread until nothing changes
        new = {f: min(group[g] for g in group if (f ^ g).bit_count() <= 12) for f in group}
        if new == group:
            break
        group = new
    got = simhash.near_duplicates(docs, most_bits=12).collect()
    assert len(got) == len(texts)
    for r in got:
        mine = group[r.fingerprint % 2**64]
        assert r.component_id == min((i for i, f in own if group[f] == mine and i is not None), default=None)


def test_packing_and_token_files(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in unique(texts).items()}
    pieces = packing.pack(docs, VOCABULARY, capacity=256).collect()
    for i, own in ids.items():
        mine = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.ids_crc32) for r in mine] == [(k, zlib.crc32(own[k : k + 256].tobytes())) for k in range(0, len(own), 256)]
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (a, at, n), (b, then, _) in zip(places, places[1:]):
        assert then == (at + n if a == b else 0) and at + n <= 256
    first_fit: list[int] = []
    for n in sorted((r.length for r in pieces), reverse=True):
        at = next((k for k, used in enumerate(first_fit) if used + n <= 256), None)
        first_fit = [*first_fit, n] if at is None else [u + n * (k == at) for k, u in enumerate(first_fit)]
    assert len({r.sequence_id for r in pieces}) <= len(first_fit)
    token_files.write_tokens(docs, f"{scratch}/tokens", VOCABULARY)
    stored, start = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start), 0
    assert len(stored) == len(texts)
    numbers = [-1 if r.doc_id is None else r.doc_id for r in stored]
    assert numbers == sorted(numbers)
    for r in stored:
        assert r.start == start
        start += r.n_tokens
        assert r.doc_id not in ids or bytes(r.ids) == ids[r.doc_id].tobytes()


def test_pieces_are_encoded_and_numbered_by_one_worker(docs, texts):
    pieces = packing.token_pieces(docs, packing.read_vocabulary(VOCABULARY), 256, 1, "doc_id", "text")
    assert pieces._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    ranks = {}
    for row in packing.ranked(pieces).collect():
        ranks.setdefault(row.length, []).append(row["rank"])
    assert all(sorted(own) == list(range(len(own))) for own in ranks.values())


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_come_back_from_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 70_001, np.uint64).astype(np.uint32)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-len(ids) * width // 8)
    for start, count in ((0, len(ids)), (3, 40_000), (70_000, 1), (9, 0)):
        assert (token_files.unpack_ids(packed, width, start, count) == ids[start : start + count]).all()


def test_language_scores(docs, texts):
    own = {i: [*t.encode().lower().split(), None] for i, t in unique(texts).items()}
    counts = Counter(w for _, t in texts for w in [*(t or "").encode().lower().split(), None])
    base = sum(counts.values()) + len(counts) + 1
    got = {r.doc_id: r for r in language_model.scores(docs, docs).collect()}
    for i, words in own.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), len(words), sum(counts.values()))
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / base) for w in words))
        assert got[i].score < 0


@pytest.mark.parametrize("common, segment_words", [(1 << 19, 1 << 22), (30, 500)])
def test_scores_count_every_word_pair(docs, texts, monkeypatch, common, segment_words):
    """Pairs of rare words and pairs seen once too, however many segments the counts fill."""
    monkeypatch.setattr(language_model, "COMMON", common)
    monkeypatch.setattr(language_model, "SEGMENT_WORDS", segment_words)
    every = [[None, *(t or "").encode().lower().split(), None] for _, t in texts]
    words, both = Counter(w for own in every for w in own[1:]), Counter(p for own in every for p in zip(own, own[1:]))
    base, prior = sum(words.values()) + len(words) + 1, language_model.PRIOR
    stored = lambda n: np.ceil(2 ** (np.floor(2 * np.log2(n)) / 2))
    got, near = {r.doc_id: r for r in language_model.scores(docs, docs).collect()}, []
    for i, text in unique(texts).items():
        own = [None, *text.encode().lower().split(), None]
        want = sum(np.log10((stored(both[a, b]) + prior * (words[b] + 1) / base) / (words[a] + prior)) for a, b in zip(own, own[1:]))
        assert got[i].score >= want - 1e-4 * len(own)  # the filter may count too many by chance, never too few
        near.append(got[i].score - want < 0.02 * len(own))
    assert np.mean(near) > 0.9


def test_numbers_come_back_from_bytes():
    for values in (np.arange(0, 2**40, 2**33 + 7, np.int64), np.array([2**64 - 1, 0, 5], np.uint64), np.zeros(0, np.uint32)):
        back = language_model.unpacked(pa.scalar(language_model.packed(values), pa.binary()), values.dtype)
        assert back.dtype == values.dtype and back.tolist() == values.tolist()


def test_rows_beside_their_matches(spark, docs):
    """Texts of rows without a match stay where they are; the rows are those of the plain join, copies and nulls too."""
    found = docs.where("doc_id is null or doc_id % 5 = 0").select("doc_id", rows.text_part(F.col("text")).alias("part")).distinct().withColumn("seen", F.lit(True))
    joins = [f(docs, found, "doc_id", "text") for f in (rows.beside, rows.beside_matches)]
    want, got = (Counter(map(str, x.collect())) for x in joins)
    assert got == want
    assert "Union" in joins[1]._jdf.queryExecution().executedPlan().toString()


def test_pieces_of_repeated_strings_are_stored_compressed(spark):
    words = random.Random(5).choices(["alpha", "beta", "gamma", "delta"], k=30_000)
    text = " ".join(words)
    folder = rows.shared_folder(spark).removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)
    before = size()
    found = suffixes.without_repeated_strings(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert [r.n_removed for r in found.select("n_removed").collect()] == [len(text)] * 2
    # Pieces overlap, so uncompressed they take several times the bytes of both texts.
    assert size() - before < 4 * len(text)


def test_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + 0.12 * rng.normal(size=16)).tolist()) for k in range(400)]
    rows += [(400 + k, rows[7][1]) for k in range(5)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16), (504, [1.0])]
    x = np.array([v for _, v in rows[:405]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[i].n_links for i in range(405)])
    assert len(got) == len(rows) and (found <= linked).all() and found.sum() >= 0.9 * linked.sum()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(500, 505))


def test_vectors_of_every_length_meet_their_own(spark):
    rng = np.random.default_rng(9)
    rows = [(k, rng.normal(size=16).tolist()) for k in range(30)] + [(40, [1.0, 2.0, 3.0]), (41, [1.0, 2.0, 3.1]), (42, [3.0, -1.0, 0.0]), (43, [2.0]), (44, [5.0])]
    rows += [(45, rows[3][1]), (46, (np.array(rows[3][1]) * 1.001 + 0.001).tolist())]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    linked = {3: (2, 3), 45: (2, 3), 46: (2, 3), 40: (1, 40), 41: (1, 40), 43: (1, 43), 44: (1, 43)}
    assert got == {i: linked.get(i, (0, i)) for i, _ in rows}


def test_vectors_of_large_cells_meet_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=16)
    x = np.array([centre + 0.25 * rng.normal(size=16) for _ in range(300)])
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>").checkpoint()
    whole = sorted(embeddings.near_vectors(rows).collect())
    monkeypatch.setattr(embeddings, "PART", 20)
    assert sorted(embeddings.near_vectors(rows).collect()) == whole
    assert sum(r.n_links for r in whole) > 1000


def test_toxicity_learns_marked_words(spark, docs):
    rnd = random.Random(4)
    rows = [(k, " ".join([f"w{rnd.randint(0, 300)}" for _ in range(60)] + ["bad"] * (k % 5 == 0))) for k in range(900)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    weights = toxicity.train(own, labels)
    scores = toxicity.toxicity(own, weights).where(toxicity.held_out(F.col("doc_id"), 5, 0)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scores]) > 0.95
    assert toxicity.toxicity(docs, weights).where("score between 0 and 1").count() == docs.count()


def test_licences(spark, docs):
    """The notices are made up for the test after usual ones."""
    extra = docs.select("doc_id", "text").union(spark.createDataFrame([(900, "a b c\nReleased under the MIT License.\nd e f"), (901, "All rights reserved.")], "doc_id long, text string"))
    got = {r.doc_id: r.licences for r in licences.licences(extra).collect()}
    assert (got[900], got[901]) == (["mit"], ["proprietary"])
    assert not any(v for k, v in got.items() if k not in (900, 901))


def test_licences_by_text_header_tag_and_name(spark, docs):
    """Notices as they stand in real files, wrapped and changed, with made-up text around them."""
    cases = [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of\nthis software and associated documentation files (the \"Software\"), to deal in\nthe Software without restriction.", "mit"),
        ("/* SPDX-License-Identifier: MIT */\nint main;", "mit"), ("some words here\n\nMIT License\n\nmore words", "mit"), ("# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", "gpl"),
        (" * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License.", "gpl"),
        ("This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", "gpl"),
        ("Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,\nWITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.", "apache-2.0"),
        ("The photographs are available under a Creative Commons Attribution 3.0 licence.", "cc-by"), ("Text under CC BY-SA 3.0", "cc-by-sa"),
        ("Redistributions of source code must retain the above copyright notice, this list of\nconditions and the following disclaimer.", "bsd"),
        ("The permit was granted free of charge to every person with a copy of the software.", None), ("She read the GNU manual and the licence of the pub.", None),
    ]
    extra = spark.createDataFrame([(1000 + k, t) for k, (t, _) in enumerate(cases)] + [(1100, "SPDX-License-Identifier: MIT OR Apache-2.0"), (1101, "SPDX-License-Identifier: Zlib")], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.licences(docs.select("doc_id", "text").union(extra)).collect()}
    assert [got[1000 + k].licences for k in range(len(cases))] == [[family] if family else [] for _, family in cases]
    assert got[1100].licences == ["apache-2.0", "mit"] and (got[1101].licences, got[1101].n_unknown) == ([], 1)


def test_unknown_licences_are_told_by_all_paragraphs(spark):
    """Made-up rows with the scores of their paragraphs: any row can raise the threshold, not only the first ones."""
    of = lambda high: spark.range(4000).select(F.lit(1).alias("n_scored"), F.when(F.col("id") >= 4000 - high, F.array(F.lit(5.0) + F.col("id") % 2)).otherwise(F.array().cast("array<double>")).alias("scores"))
    assert [licences.threshold(of(high)) for high in (0, 4, 6, 40)] == [0, 0, 5, 6]


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        substrings.deduplicated(none), suffixes.without_repeated_strings(none), simhash.one_of_each(none), packing.pack(none, VOCABULARY),
        decontamination.without_benchmark(none, benchmark), toxicity.without_toxic(none, labels), language_model.scores(none, none), licences.licences(none),
    ):
        assert found.count() == 0
    assert decontamination.without_benchmark(docs, benchmark).count() == docs.count()


def test_pipeline_keeps_columns_and_takes_effect(spark, docs, texts, scratch):
    spark.createDataFrame([(1, texts[0][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(k, 0) for k in range(50)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, scratch).checkpoint()
        assert now.columns == docs.columns
    left = {r.doc_id for r in now.collect()}
    assert 0 not in left and 1 in left and len(left & {5, 100, 101, 102, 103}) == 1
    assert corpus_pipeline.pack_sequences(spark, now, scratch).select("doc_id").distinct().count() == len(left)


def test_digest_is_of_whole_texts(docs):
    rows = substrings.without_repeats(docs, 10_000).select(F.col("row.text").alias("text"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("d")).collect()
    assert all(r.d == hashlib.sha256(b" ".join((r.text or "").encode().split())).hexdigest() for r in rows)


def test_words_encoded_apart_give_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    from plover.llm.tokens import Encoder, read_vocabulary

    tokenizer = Tokenizer.from_file(VOCABULARY)
    # Odd texts made up for the test: other cases of letters, marks that combine, special tokens, runs of punctuation.
    odd = [
        None, "", "  ", "it's 'S don'T we'LL'", "İstanbul ŸÿSS ß ẞ", "é áb Á. é!", "\x01 a\x01b", "x" * 5000, "ﬁ K Å ſ", "#a# a##b c''d",
        "tabs\tand no-break spaces\r\nlines", "a<|endoftext|>b <|endoftext|>", "Σας ΟΔΟΣ", "ab12cd 3.14,", "Made, made. MADE?! É'S",
    ]
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for t in odd]
    encoder = Encoder(read_vocabulary(VOCABULARY), 1)
    assert list(encoder.encode(iter(odd))) == want
    assert list(encoder.encode(iter(odd))) == want


def test_new_words_are_encoded_together(monkeypatch):
    from plover.llm.tokens import Encoder, read_vocabulary

    encoder, sent = Encoder(read_vocabulary(VOCABULARY), 1), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts, *other: sent.extend(texts) or ids(texts, *other))
    texts = [f"Some words, and number{k} or w{'o' * k}rd." for k in range(100)]
    first = list(encoder.encode(iter(texts)))
    assert len(sent) <= 2
    assert list(encoder.encode(iter(texts))) == first and len(sent) <= 2


def test_repeats_in_periodic_and_overlapping_texts(spark):
    period = " ".join(["a b c"] * 60)
    shared = " ".join(f"s{k}" for k in range(40))
    rows = [(1, "x " * 90), (2, period), (3, f"one {shared} two"), (4, f"{period} three {shared}"), (5, f"four {shared[10:]} {period}"), (5, "x " * 30), (6, None), (7, shared)]
    got = {(r.row.doc_id, r.row.text): r.kept_text for r in substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=7).collect()}
    order = sorted(rows, key=lambda r: r[0])
    seen, starts = {}, {}
    for doc, text in order:
        words = (text or "").split()
        for k in range(len(words) - 6):
            seen.setdefault(tuple(words[k : k + 7]), []).append((doc, text, k))
    for places in seen.values():
        # The two texts with the id 5 share no window with each other alone, so their order doesn't matter.
        for doc, text, k in sorted(places, key=lambda p: (p[0], p[2]))[1:]:
            starts.setdefault((doc, text), set()).add(k)
    for doc, text in rows:
        gone = {k + j for k in starts.get((doc, text), ()) for j in range(7)}
        assert got[doc, text] == " ".join(w for k, w in enumerate((text or "").split()) if k not in gone)


def test_packing_stage_leaves_no_encoder_in_workers(spark, docs, scratch):
    def kept(batches):
        """Ask a worker for the vocabulary that it keeps an encoder of."""
        from plover.llm.tokens import Encoder

        for _ in batches:
            yield pa.record_batch([pa.array([Encoder._last and id(Encoder._last[1])], pa.int64())], ["kept"])

    held = lambda: {r.kept for r in spark.range(0, 64, 1, 16).mapInArrow(kept, "kept long").collect()} - {None}
    before = held()
    assert corpus_pipeline.pack_sequences(spark, docs.repartition(16), scratch).count() >= docs.count()
    assert held() <= before


def test_encoder_remembers_few_words_if_asked_to():
    from plover.llm.tokens import Encoder, read_vocabulary

    texts = [" ".join(f"word{k * 50 + i}" for i in range(50)) for k in range(40)]
    few, many = (Encoder(read_vocabulary(VOCABULARY), 1, n) for n in (100, 10_000))
    assert [x for t in texts for x in few.encode([t])] == list(many.encode(texts))
    assert len(few.known) + len(few.older) < 400 < len(many.known)
