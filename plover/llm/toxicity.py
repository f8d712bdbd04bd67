"""Toxicity scores by logistic regression over hashed words, word pairs and skip-pairs.

FTRL-proximal learning gives each weight a rate of its own and leaves most weights at zero, so
the model is small enough to send to every worker. It learns from a bounded sample of labelled
documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.rows import read_table, text_part
from plover.llm.texts import BYTE_VALUES, groups, mix, span_hashes, word_bounds

FEATURE_BITS = 20
#: Labelled documents that the model learns from at most; the same ones for the same ids.
MOST_TRAINING_ROWS = 12_000
#: Passes over them.
PASSES = 3
RATE, RATE_OFFSET, L1, L2 = 1.0, 1.0, 6.0, 1.0
#: Bytes of a word's start that make features of their own.
STEMS = (4, 6)
#: Words are runs of letters, digits and bytes beyond ASCII, whatever their case.
PARTS_WORDS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the number of each feature: words, their first bytes, neighbours, and words with one between them."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, PARTS_WORDS)
    hashes = span_hashes(BYTE_VALUES[data], starts, ends)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found, rows = [hashes], [row]
    for length in STEMS:  # inflected forms share them
        found.append(mix(span_hashes(BYTE_VALUES[data], starts, np.minimum(ends, starts + length)) + np.uint64(length)))
        rows.append(row)
    for gap in (1, 2):
        same = row[:-gap] == row[gap:]
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
        rows.append(row[:-gap][same])
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def learn(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """FTRL-proximal weights, the bias last, for (distinct features, label) pairs."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((RATE_OFFSET + np.sqrt(n)) / RATE + L2)

    for own_pass in range(PASSES):
        for k in np.random.default_rng(own_pass).permutation(len(examples)):
            at, label = examples[k]
            own_z, own_n = z[at], n[at]
            w = weights(own_z, own_n)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] = own_z + gradient - (np.sqrt(own_n + gradient**2) - np.sqrt(own_n)) / RATE * w
            n[at] = own_n + gradient**2
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Weights learnt from docs whose id has a label, those of the held-out fifth left out."""
    spark = docs.sparkSession
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col), 5, 0))
    usable = usable.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING_ROWS)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id")

    bias = np.int32(1 << FEATURE_BITS).tobytes()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in groups(batch.column("text")):
                row, own = features(data, offsets)
                both = np.unique((row << FEATURE_BITS) + own)
                parts = np.split((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(both >> FEATURE_BITS, np.arange(1, end - begin)))
                columns = [batch.column(c).slice(begin, end - begin) for c in ("doc_id", "label")]
                yield pa.record_batch([*columns, pa.array([p.tobytes() + bias for p in parts], pa.binary())], ["doc_id", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [  # read where they are, as copies would stay with the worker
            (np.frombuffer(own.as_buffer(), np.int32), int(label.as_py()))
            for batch in batches for label, own in zip(batch.column("label"), batch.column("features"))
        ]
        found = learn(examples)
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["feature", "weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    extracted = rows.mapInArrow(extract, f"doc_id {kind}, label int, features binary")
    # At most MOST_TRAINING_ROWS rows, in one order, so that the same data gives the same weights.
    learnt = extracted.repartition(1).sortWithinPartitions("doc_id", "features").mapInArrow(fit, "feature long, weight double").toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[learnt["feature"]] = learnt["weight"]
    return weights


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The score of each text, from 0 to 1."""
    matters, sums = weights != 0, np.full(len(texts), weights[-1])
    for begin, end, data, offsets in groups(texts):
        row, own = features(data, offsets)
        hit = matters[own]
        both = np.unique((row[hit] << FEATURE_BITS) + own[hit])
        sums[begin:end] += np.bincount(both >> FEATURE_BITS, weights[both & ((1 << FEATURE_BITS) - 1)], end - begin)
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def text_score(text: Column, weights: np.ndarray) -> Column:
    """The score of a text, from 0 to 1; null and empty texts have what the bias alone gives."""
    at = np.flatnonzero(weights)
    sent = SparkSession.active().sparkContext.broadcast((at, weights[at]))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[sent.value[0]] = sent.value[1]
        for texts in batches:
            yield pa.array(scores(texts, weights))

    return score(text)


def toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, part, score) of each row; part tells rows apart that share an id or have none."""
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), text_part(text).alias("part"), text_score(text, weights).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that score below one half. Each is scored where it is read; no row is shuffled."""
    return docs.where(text_score(F.col(text_col), train(docs, labels, id_col, text_col)) < 0.5)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Each document's score, its verdict at one half, and whether learning left the document out."""
    docs = read_table(spark, folder, "documents")
    found = toxicity(docs, train(docs, read_table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
