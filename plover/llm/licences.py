"""Licence notices in documents: known wording, and a trained classifier for notices of other licences.

A paragraph names a licence family if it holds one of its phrases, its name alone on a line, its
SPDX tag, or enough word triples of a paragraph of its full text or header. Of the other
paragraphs, a sparse logistic regression for each family tells which read like a licence all the
same: those that score above a threshold, as a whole or by one line, are of unknown licence. The
threshold goes by the scores of all paragraphs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import read_table, shared_folder
from plover.llm.texts import BYTE_VALUES, groups, ranges, run_hashes, span_hashes, word_bounds
from plover.llm.toxicity import FEATURE_BITS, LOWER, PARTS_WORDS, features, learn

#: Usual short notices of each licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "mit": ["Released under the MIT License.", "This software is distributed under the terms of the MIT License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "bsd": ["Released under the BSD License.", "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
FAMILIES = list(NOTICES)
#: Wording that names a family wherever it stands, whatever the case and punctuation.
PHRASES = {
    "apache-2.0": ["under the Apache License", "under Apache License", "under the Apache 2.0", "under Apache 2.0"],
    "mit": ["under the MIT License", "under an MIT License", "under a MIT License", "under MIT License", "under the terms of the MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["under the GNU General Public License", "terms of the GNU General Public License", "under the GNU GPL", "under the GPL", "under GPL v2", "under GPL v3", "under GPLv2 or", "under the GPLv2", "under the GPLv3"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial", "under CC BY-NC", "under a CC BY-NC", "under the CC BY-NC"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "under CC BY-SA", "under a CC BY-SA", "under the CC BY-SA"],
    "cc-by": [f"{name} {version}" for name in ("Creative Commons Attribution", "under CC BY", "under a CC BY", "under the CC BY") for version in ("4.0", "3.0", "2.5", "2.0")],
    "bsd": ["under the BSD License", "under a BSD License", "under BSD License", "under a BSD-style license", "2-clause BSD License", "3-clause BSD License", "Redistribution and use in source and binary forms, with or without modification", "Redistributions of source code must retain the above copyright notice"],
    "proprietary": ["All rights reserved"],
}
#: A family's name, as a line of its own.
NAMES = {
    "apache-2.0": ["Apache License", "Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0"],
    "mit": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT"],
    "gpl": ["GNU General Public License", "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0"],
    "cc-by-nc": ["CC BY-NC", "CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"],
    "cc-by-sa": ["CC BY-SA", "CC BY-SA 4.0", "CC BY-SA 3.0"],
    "cc-by": ["CC BY", "CC BY 4.0", "CC BY 3.0"],
    "bsd": ["BSD License", "The BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "New BSD License", "Simplified BSD License"],
}
SPDX = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.IGNORECASE)
#: How the SPDX identifiers of each family begin; the first that fits counts.
IDENTIFIERS = {"apache-2.0": "apache-2", "mit": "mit", "gpl": "gpl-", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by-", "bsd": "bsd-"}
#: Triples that a paragraph of a full text needs to be told by them.
LEAST_TRIPLES = 8
#: Lines that stand for ordinary text at most, from anywhere in any document, and changed copies of each notice to learn from.
ORDINARY_LINES, COPIES = 3000, 60
#: The share of paragraphs without a known licence that may score above the threshold, and steps of a score that it is told by.
FALSE_ALARMS, SCORE_STEPS = 0.001, 64
LEAST_SHARED = 0.5
LINE = 10


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word whatever its case, and the number of words before each row and in all."""
    starts, ends, first = word_bounds(data, offsets, PARTS_WORDS)
    return span_hashes(BYTE_VALUES[LOWER[data]], starts, ends), first


def hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(data, np.array([0, len(data)]))[0]


@cache
def full_texts() -> dict[str, list[str]]:
    """The paragraphs of each family's full texts. Those of Creative Commons share most of theirs; their phrases tell them apart."""
    found: dict[str, list[str]] = {family: [] for family in FAMILIES}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        family = next(f for f in FAMILIES if path.stem.startswith(f))
        found[family] += re.split(r"\n\s*\n", path.read_text())
    return found


@cache
def wording() -> tuple[np.ndarray, ...]:
    """Sorted triples, the template of each, and of each template the family and how many triples it takes.

    Triples of full texts that other families have too don't count.
    """
    templates = [(k, np.unique(run_hashes(hashed(t), 3)), 1.0) for k, f in enumerate(FAMILIES) for t in PHRASES[f]]
    long = [(k, np.unique(run_hashes(hashed(t), 3))) for k, f in enumerate(FAMILIES) for t in [*NOTICES[f], *full_texts()[f]]]
    of_family = [np.concatenate([np.zeros(0, np.uint64), *(t for own, t in long if own == k)]) for k in range(len(FAMILIES))]
    for k, triples in long:
        own = triples[~np.isin(triples, np.concatenate(of_family[:k] + of_family[k + 1 :]))]
        if len(own) >= LEAST_TRIPLES:
            templates.append((k, own, LEAST_SHARED))
    keys = np.concatenate([t for _, t, _ in templates])
    template, order = np.repeat(np.arange(len(templates)), [len(t) for _, t, _ in templates]), np.argsort(keys, kind="stable")
    return keys[order], template[order], np.array([k for k, _, _ in templates]), np.array([np.ceil(len(t) * share) for _, t, share in templates])


@cache
def name_hashes() -> dict[int, int]:
    return {int(run_hashes(own, len(own))[0]): FAMILIES.index(f) for f, names in NAMES.items() for own in map(hashed, names)}


def lines_and_paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line begins, and the end of all; the same of each paragraph. Lines without a word part paragraphs."""
    lines = np.union1d(np.flatnonzero(data == LINE) + 1, offsets).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(~PARTS_WORDS[data])])[lines]
    return lines, np.union1d(lines[1:][np.diff(before) == 0], offsets).astype(np.int64)


def named(data: np.ndarray, lines: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pairs of a paragraph and a family that its wording names, as rows; -1 is a licence of no known family."""
    own, first = words(data, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    triples = run_hashes(own, 3)
    keys, template, family, needed = wording()
    begin = np.searchsorted(keys, triples)
    at = np.flatnonzero((keys[np.minimum(begin, len(keys) - 1)] == triples) & (row[: len(triples)] == row[2:][: len(triples)]))
    copies = np.searchsorted(keys, triples[at], "right") - begin[at]
    both = np.unique(np.repeat(row[at], copies) * len(keys) + ranges(begin[at], copies))
    pairs, n = np.unique(both // len(keys) * len(needed) + template[both % len(keys)], return_counts=True)
    pairs = pairs[n >= needed[pairs % len(needed)]]
    found = [np.stack([pairs // len(needed), family[pairs % len(needed)]], axis=1)]
    edges = np.searchsorted(word_bounds(data, bounds, PARTS_WORDS)[0], lines)
    full = np.diff(edges) > 0
    hashes, names = span_hashes(own, edges[:-1][full], edges[1:][full]), name_hashes()
    for k in np.flatnonzero(np.isin(hashes, np.array(list(names), np.uint64))):
        found.append(np.array([[row[edges[:-1][full][k]], names[int(hashes[k])]]]))
    for k in np.unique(row[np.flatnonzero(triples == run_hashes(hashed("SPDX-License-Identifier"), 3)[0])]):
        for tag in SPDX.findall(data[bounds[k] : bounds[k + 1]].tobytes().decode()):
            for name in re.split(r"\s+(?:or|and)\s+", re.sub(r"(?i)\s+with\s+\S+|[()*/#<>-]+\s*$|[()]", "", tag).strip().lower()):
                found.append(np.array([[k, next((FAMILIES.index(f) for f, start in IDENTIFIERS.items() if name.startswith(start)), -1)]]))
    return np.unique(np.concatenate(found), axis=0)


def names_licence(text: str) -> bool:
    data = np.frombuffer(text.encode(), np.uint8)
    return len(named(data, *lines_and_paragraphs(data, np.array([0, len(data)])))) > 0


def _by_paragraph(texts: list[str]) -> list[np.ndarray]:
    found = []
    for begin, end, data, offsets in groups(pa.array(texts)):
        row, own = features(data, offsets)
        found += [np.append(np.unique(own[row == k]), 1 << FEATURE_BITS) for k in range(end - begin)]
    return found


def train(ordinary: list[str]) -> np.ndarray:
    """A row of weights for each family, the bias last, given ordinary lines."""
    rng, notices, family = np.random.default_rng(6), [], []
    for k, name in enumerate(FAMILIES):
        for notice in NOTICES[name]:
            own = notice.split()
            notices += [" ".join(w for w in own if rng.random() > 0.05) if copy else notice for copy in range(COPIES)]
            family += [k] * COPIES
        notices += full_texts()[name]
        family += [k] * len(full_texts()[name])
    ordinary = [t for t in ordinary if t.strip() and not names_licence(t)]
    positive, negative = _by_paragraph(notices), _by_paragraph(ordinary)
    return np.stack([learn([(x, int(f == k)) for x, f in zip(positive, family)] + [(x, 0) for x in negative]) for k in range(len(FAMILIES))])


def threshold(scanned: DataFrame) -> float:
    """The least score, 0 or more, that no more than FALSE_ALARMS of all paragraphs in n_scored lie above; `scores` has those above 0."""
    allowed = FALSE_ALARMS * (scanned.agg(F.sum("n_scored")).first()[0] or 0)
    steps = scanned.select(F.explode("scores").alias("score")).groupBy(F.ceil(F.col("score") * SCORE_STEPS).alias("step")).count()
    for step, n in sorted(steps.collect(), reverse=True):  # as many rows as scores have steps
        allowed -= n
        if allowed < 0:
            return step / SCORE_STEPS
    return 0.0


def licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, licences, n_notices, n_unknown) of each row: the families found, sorted, how often a
    paragraph names one, and the paragraphs of unknown licence. Null and empty texts have none."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = rows.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    weights = train([r["line"] for r in lines.orderBy(F.xxhash64("doc_id", "line"), "line").limit(ORDINARY_LINES).collect()])
    at = np.flatnonzero(weights.any(axis=0))
    sent = spark.sparkContext.broadcast((at, weights[:, at]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full((1 << FEATURE_BITS) + 1, -1, np.int32)
        place[sent.value[0]] = np.arange(len(sent.value[0]))
        own_weights = sent.value[1]
        bias = own_weights[:, place[-1]] if place[-1] >= 0 else np.zeros(len(FAMILIES))

        def score(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            """The highest score of any family for each stretch of text; the lowest there is without a word."""
            row, own = features(data, bounds)
            hit = place[own] >= 0
            both = np.unique((row[hit] << FEATURE_BITS) + own[hit])
            at, feature = both >> FEATURE_BITS, place[both & ((1 << FEATURE_BITS) - 1)]
            best = np.max([np.bincount(at, w[feature], len(bounds) - 1) + b for w, b in zip(own_weights, bias)], axis=0)
            return np.where(np.bincount(row, minlength=len(bounds) - 1) > 0, best, -np.inf)

        for batch in batches:
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            notices, unknown, scored = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            likely: list[list[float]] = [[] for _ in range(batch.num_rows)]
            for begin, _, data, offsets in groups(batch.column("text")):
                lines, bounds = lines_and_paragraphs(data, offsets)
                doc = begin + np.searchsorted(offsets, bounds[:-1], "right") - 1
                known = named(data, lines, bounds)
                for k, family in known.tolist():
                    if family >= 0:
                        found[doc[k]].add(FAMILIES[family])
                        notices[doc[k]] += 1
                scores = score(data, bounds)
                np.maximum.at(scores, np.searchsorted(bounds, lines[:-1], "right") - 1, score(data, lines))
                scores[known[:, 0]] = -np.inf
                np.add.at(scored, doc[np.isfinite(scores)], 1)
                for k in np.flatnonzero(scores > 0):
                    likely[doc[k]].append(float(scores[k]))
                np.add.at(unknown, doc[np.unique(known[known[:, 1] < 0, 0])], 1)
            columns = {
                "doc_id": batch.column("doc_id"), "licences": pa.array([sorted(f) for f in found], pa.list_(pa.string())), "n_notices": pa.array(notices),
                "n_tagged": pa.array(unknown), "n_scored": pa.array(scored), "scores": pa.array(likely, pa.list_(pa.float64())),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    kind, file = rows.schema["doc_id"].dataType.simpleString(), f"{shared_folder(spark)}/licences-{uuid.uuid4().hex}"
    rows.mapInArrow(scan, f"doc_id {kind}, licences array<string>, n_notices long, n_tagged long, n_scored long, scores array<double>").write.parquet(file)
    scanned = spark.read.parquet(file)
    least = threshold(scanned)
    above = F.size(F.filter("scores", lambda score: score > least))
    return scanned.select("doc_id", "licences", "n_notices", (F.col("n_tagged") + above).alias("n_unknown"))


def licence_scan(spark, folder: str) -> DataFrame:
    """The licence families that each document's notices name."""
    return licences(read_table(spark, folder, "documents"))
