"""Near-duplicate vectors by binary codes from iterative quantisation.

A rotation learnt from a bounded sample makes the signs of a vector's components a balanced
code. Each table indexes every vector under some bits of its code, and vectors that meet in any
table are compared by their original components. Equal vectors count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import read_table
from plover.operators.hashtags import connected_components

LEAST_COSINE = 0.9
#: Vectors that the rotation is learnt from at most.
SAMPLE = 10_000
#: A pair exactly at the least cosine is missed by all tables at most this often.
MISSED = 0.03
ROUNDS = 30
BLOCK = 256
#: Vectors of a cell compared in one task; larger cells are cut, and each two parts meet in a task of their own.
PART = 4096
PLACE = ["table", "cell", "first", "second"]


def rotation(sample: np.ndarray) -> np.ndarray:
    """Projects vectors so that the signs lose least: principal axes, turned towards the corners of a cube."""
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    axes = axes[:64].T
    flat, turn = sample @ axes, np.linalg.qr(np.random.default_rng(9).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def tables(n: int, width: int, least_cosine: float) -> np.ndarray:
    """A mask of code bits for each table: more bits for more vectors, and as many tables as the recall then needs."""
    bits = min(width, max(12, ceil(log2(max(n, 1) / 32))))
    meet = (1 - acos(least_cosine) / pi) ** bits
    rng = np.random.default_rng(10)
    return np.array([sum(1 << int(b) for b in rng.choice(width, bits, replace=False)) for _ in range(ceil(log(MISSED) / log(1 - meet)))], np.uint64)


def compare(ids: np.ndarray, weights: np.ndarray, codes: np.ndarray, vectors: np.ndarray, earlier: np.ndarray, least: float, parts: np.ndarray | None = None) -> tuple[np.ndarray, list]:
    """For the vectors of one cell: how many others each links with, and links that keep them connected.

    Pairs that meet in an earlier table were counted there. Given parts, only vectors of different ones are paired.
    """
    counts, links = np.zeros(len(ids), np.int64), []
    for at in range(0, len(ids), BLOCK):
        a, b = np.nonzero(vectors[at : at + BLOCK] @ vectors.T >= least)
        a += at
        a, b = a[a != b], b[a != b]
        if parts is not None:
            across = parts[a] != parts[b]
            a, b = a[across], b[across]
        new = np.ones(len(a), bool)
        differ = codes[a] ^ codes[b]
        for mask in earlier:
            new &= (differ & mask) != 0
        counts += np.bincount(a[new], weights[b[new]], len(ids)).astype(np.int64)
        if len(ids) <= BLOCK:
            return counts, [(ids[a[a < b]], ids[b[a < b]])]
    left = np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = vectors[left] @ vectors[at] >= least
            if parts is not None:
                near &= parts[left] != parts[at]
            if near.any():
                links.append((np.full(near.sum(), ids[at]), ids[left[near]]))
                reached += left[near].tolist()
                left = left[~near]
    return counts, links


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id) of each row.

    Rows link at least_cosine or more with others of their length. Null and zero vectors and those with null or non-finite
    components link with nothing. Ids are taken to be unique; rows without one are left out.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(finite)
    # Vectors of different models stand apart by their length; each length has an index of its own.
    lengths = sorted(r.n for r in usable.select(F.size("v").alias("n")).distinct().collect())
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.unionByName, [_linked(usable.where(F.size("v") == n), n, least_cosine) for n in lengths])
    return rows.join(found, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _linked(usable: DataFrame, width: int, least_cosine: float) -> DataFrame:
    """(v, n_links, component_id) of each different vector; all have `width` components."""
    spark = usable.sparkSession
    distinct = usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).checkpoint()
    sample = np.stack(distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["v"].to_numpy())
    turn = rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    masks = tables(distinct.count(), turn.shape[1], least_cosine)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("v").flatten().to_numpy().reshape(-1, width)
            own = own / np.abs(own).max(axis=1, keepdims=True)
            own = own / np.linalg.norm(own, axis=1, keepdims=True)
            bits = np.zeros((len(own), 64), np.uint8)
            bits[:, : turn.shape[1]] = own @ turn >= 0
            codes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
            raw = pa.array([v.tobytes() for v in own], pa.binary())
            for k, mask in enumerate(masks):
                yield pa.record_batch(
                    [pa.array(np.full(len(own), k, np.int32)), pa.array((codes & mask).view(np.int64)), pa.array(codes.view(np.int64)), batch.column("id"), batch.column("n"), raw],
                    ["table", "cell", "code", "id", "n", "v"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by their place."""
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            k, codes, ids, n, part = (table.column(c).to_numpy() for c in ("table", "code", "id", "n", "part"))
            first, second = (table.column(c).to_numpy() for c in ("first", "second"))
            own = np.frombuffer(b"".join(table.column("v").to_pylist()), np.float64).reshape(-1, width)
            edges = np.flatnonzero(np.concatenate([[True], np.any([np.diff(table.column(c).to_numpy()) != 0 for c in PLACE], axis=0), [True]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a > 1:
                    counts, links = compare(ids[a:b], n[a:b], codes[a:b].view(np.uint64), own[a:b], masks[: k[a]], least_cosine, None if first[a] == second[a] else part[a:b])
                    at = np.flatnonzero(counts)
                    u = np.concatenate([ids[a:b][at], *(x for x, _ in links)])
                    v = np.concatenate([ids[a:b][at], *(x for _, x in links)])
                    if len(u):
                        yield pa.record_batch([u, v, np.concatenate([counts[at], np.zeros(len(u) - len(at), np.int64)])], ["u", "v", "n_links"])

        for batch in batches:
            first, last = (tuple(batch.column(c)[k].as_py() for c in PLACE) for k in (0, batch.num_rows - 1))
            held.append(batch)
            if first != last:
                table = pa.Table.from_batches(held)
                same = np.all([table.column(c).to_numpy() == value for c, value in zip(PLACE, last)], axis=0)
                whole = int(np.argmax(same))
                yield from done(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from done(pa.Table.from_batches(held))

    indexed = distinct.mapInArrow(index, "table int, cell long, code long, id long, n long, v binary")
    large = indexed.groupBy("table", "cell").count().where(F.col("count") > PART).select("table", "cell", F.ceil(F.col("count") / PART).cast("int").alias("parts")).checkpoint()
    placed = indexed.join(F.broadcast(large), ["table", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("*", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")).drop("parts", "other")
    met = placed.repartition(*PLACE).sortWithinPartitions(*PLACE).mapInArrow(meet, "u long, v long, n_links long").checkpoint()
    counts = met.where("u = v").groupBy(F.col("u").alias("id")).agg(F.sum("n_links").alias("others"))
    classes = connected_components(spark, distinct.select(F.col("id").alias("node")), met.where("u <> v").select("u", "v").distinct())
    found = distinct.join(counts, "id", "left").join(classes, F.col("id") == F.col("node"))
    return found.select("v", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.col("component").alias("component_id"))


def vector_groups(spark, folder: str) -> DataFrame:
    """How many near copies each vector has, its group, and whether it is the one of its group to keep."""
    found = near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
