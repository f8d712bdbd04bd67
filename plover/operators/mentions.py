"""Mentions in post texts and the influence ranking of the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions import mentions


def mention_counts(raw: DataFrame) -> DataFrame:
    """Per mentioned name (lower-cased): all occurrences, and distinct posts mentioning it."""
    found = raw.where(F.col("text").isNotNull()).select("id_str", F.explode(mentions("text")).alias("name"))
    return found.groupBy("name").agg(F.count("*").alias("mentions"), F.count_distinct("id_str").alias("posts"))


def mention_graph(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: lower-cased author and mentioned names; one edge per distinct
    author → mentioned pair, self-mentions excluded."""
    posts = raw.where(F.col("text").isNotNull()).select(
        F.lower("user_name").alias("src"), mentions("text").alias("names")
    )
    edges = (
        posts.select("src", F.explode("names").alias("dst"))
        .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    authors = posts.select(F.col("src").alias("name")).where(F.col("name").isNotNull())
    mentioned = posts.select(F.explode("names").alias("name"))
    nodes = authors.unionByName(mentioned).distinct()
    return nodes, edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 200
) -> DataFrame:
    """``name, score``: the stationary distribution of the random walk with teleport.

    s(v) = (1 - d) / N + d * (sum over edges u→v of s(u) / outdeg(u) + dangling mass / N),
    where the dangling mass is the score held by nodes without outgoing edges. Each
    iteration is one join of the edge list with the scores and one grouped sum; scores
    are checkpointed every iteration so the loop's lineage stays one step long.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("name", F.lit(None).cast("double").alias("score")).limit(0)
    out_deg = edges.groupBy("src").agg(F.count("*").alias("deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint(eager=True)
    has_out = out_deg.select(F.col("src").alias("name"), F.lit(True).alias("has_out"))
    scores = nodes.join(has_out, "name", "left").select(
        "name", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score")
    ).checkpoint(eager=True)
    for _ in range(max_iter):
        dangling = scores.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).collect()[0][0]
        base = (1.0 - damping) / n + damping * dangling / n
        flow = weighted.join(scores.select(F.col("name").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("name")
        ).agg(F.sum(F.col("score") * F.col("w")).alias("inflow"))
        updated = scores.join(flow, "name", "left").select(
            "name", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"), F.col("score").alias("prev")
        ).checkpoint(eager=True)
        delta = updated.agg(F.sum(F.abs(F.col("score") - F.col("prev")))).collect()[0][0]
        scores = updated.drop("prev")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"page rank did not converge in {max_iter} rounds")
    return scores.select("name", "score")
