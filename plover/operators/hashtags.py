"""Reports over every tag of the input documents, not only the stored first tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import post_tags, wide_engagement


def document_tags(tweets: DataFrame) -> DataFrame:
    """``id_str, tag``: one row per document and distinct non-empty tag it carries."""
    return tweets.where(F.col("id_str").isNotNull()).select("id_str", F.explode(post_tags("hashtags")).alias("tag"))


def all_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Per tag: distinct posts carrying it and document rows carrying it (repeats counted).

    The distinct count is planned as a two-level aggregate (tag and post id first), so a
    tag carried by a large share of posts is still combined map-side.
    """
    return document_tags(tweets).groupBy("tag").agg(
        F.count_distinct("id_str").alias("posts"), F.count("*").alias("documents")
    )


def tag_pairs(tags: F.Column) -> F.Column:
    """Array of ``struct(tag_a, tag_b)`` for every unordered pair of a sorted, distinct array."""
    sorted_tags = F.array_sort(tags)
    return F.flatten(
        F.transform(
            sorted_tags,
            lambda a, i: F.transform(
                F.slice(sorted_tags, i + 2, F.greatest(F.size(sorted_tags) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def hashtag_pairs(tweets: DataFrame) -> DataFrame:
    """Per pair of distinct tags found together in a document: distinct posts having both.

    Pairs are formed inside each document's own tag list (code point order, ``tag_a`` first)
    and then counted across documents with one grouped aggregate.
    """
    docs = tweets.where(F.col("id_str").isNotNull()).select("id_str", tag_pairs(post_tags("hashtags")).alias("p"))
    pairs = docs.select("id_str", F.inline("p"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count_distinct("id_str").alias("posts"))


def language_hashtag_counts(raw: DataFrame) -> DataFrame:
    """Per stored language and first hashtag: rows and mean retweets plus likes."""
    return raw.groupBy("lang", "hashtags").agg(
        F.count("*").alias("posts"), F.avg(wide_engagement("retweet_count", "favorite_count")).alias("avg_engagement")
    )


def approx_top_hashtags(tweets: DataFrame, k: int = 10, max_items_tracked: int = 100_000) -> DataFrame:
    """Estimated ``k`` most frequent tags over every occurrence, in one pass.

    ``approx_top_k`` keeps a bounded frequent-items sketch per task and merges the
    sketches, so no shuffle of tags happens. With ``max_items_tracked`` counters the count
    error is below about ``3.5 / max_items_tracked`` of all occurrences.
    """
    occ = tweets.select(F.explode(F.filter("hashtags", lambda t: t.isNotNull() & (t != F.lit("")))).alias("tag"))
    top = occ.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item"))
    return items.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("tag"),
        F.col("item.count").cast("bigint").alias("count_estimate"),
    )


# --- connected components ---------------------------------------------------------------


def cooccurrence_edges(tweets: DataFrame) -> DataFrame:
    """Undirected tag links ``(u, v)`` with ``u < v``, one row per distinct pair."""
    docs = tweets.select(tag_pairs(post_tags("hashtags")).alias("p"))
    return docs.select(F.inline("p")).select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalise(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    to_min = m.select("u", F.col("m").alias("v"))
    return _normalise(linked.unionByName(to_min))


def _normalise(edges: DataFrame) -> DataFrame:
    e = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    return e.where(F.col("u") != F.col("v")).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component``: the smallest node of each node's connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) on the edge list.
    Each round is a grouped aggregate and a join; the edge count shrinks towards a star
    around each component's minimum, typically in a logarithmic number of rounds. The edge
    list is checkpointed to the session's checkpoint folder after every round, so lineage
    stays short, the convergence test compares two stored edge lists, and a lost executor
    does not restart the loop.
    """
    e = _normalise(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        before = e
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _same_edges(before, e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Every non-minimal node now points straight at its component's minimum.
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    labels = labels.groupBy("node").agg(F.min("component").alias("component"))
    minima = e.select(F.col("u").alias("node")).distinct().select("node", F.col("node").alias("component"))
    labelled = labels.unionByName(minima.join(labels.select("node"), "node", "left_anti"))
    return nodes.join(labelled, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two stored edge lists are equal: counts first, the full comparison only if they agree."""
    if a.count() != b.count():
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def hashtag_cooccurrence_components(spark: SparkSession, tweets: DataFrame) -> DataFrame:
    """Per tag: the smallest tag of its co-occurrence cluster and the cluster's size."""
    nodes = tweets.select(F.explode(post_tags("hashtags")).alias("node")).distinct()
    comp = connected_components(spark, nodes, cooccurrence_edges(tweets))
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "component_size")
