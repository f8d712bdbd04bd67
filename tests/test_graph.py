"""Connected components and PageRank against plain-Python versions on small graphs."""

from __future__ import annotations

import numpy as np
import pytest

from plover.operators import hashtags, mentions


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_of_tag_lists(spark):
    docs = [["#a", "#b"], ["#b", "#c"], ["#d"], ["#e", "#f", "#g"], ["#g", "#a"], ["#h", "#h"], ["#i", ""], None, [None, "#j", "#k"]]
    tweets = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id_str string, hashtags array<string>")
    got = {r.tag: (r.component, r.component_size) for r in hashtags.hashtag_cooccurrence_components(spark, tweets).collect()}
    nodes = {t for d in docs if d for t in d if t}
    edges = [(a, b) for d in docs if d for a in d for b in d if a and b and a < b]
    assert got == union_find_components(nodes, edges)


def test_components_of_a_long_chain(spark):
    n = 200
    docs = [[f"#t{i:03d}", f"#t{i + 1:03d}"] for i in range(n)]
    tweets = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id_str string, hashtags array<string>")
    got = {r.tag: (r.component, r.component_size) for r in hashtags.hashtag_cooccurrence_components(spark, tweets).collect()}
    assert set(got.values()) == {("#t000", n + 1)}


def power_iteration(names, edges, d=0.85):
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(s[idx[v]] for v in names if v not in out)
        new += d * dangling / n
        for a, targets in out.items():
            for b in targets:
                new[idx[b]] += d * s[idx[a]] / len(targets)
        if np.abs(new - s).sum() < 1e-14:
            s = new
            break
        s = new
    return {v: s[idx[v]] for v in names}


def test_mention_rank_matches_power_iteration(spark):
    # Made-up posts for the test.
    posts = [
        ("1", "ana", "hi @bo and @cy"),
        ("2", "Bo", "@ana thanks @ANA"),
        ("3", "cy", "talking to myself @cy"),
        ("4", "dee", "@ghost is quiet"),
        ("5", "ana", None),
        ("6", "eve", "no mentions here"),
    ]
    raw = spark.createDataFrame(posts, "id_str string, user_name string, text string")
    nodes, edges = mentions.mention_graph(raw)
    got = {r.name: r.score for r in mentions.page_rank(nodes, edges).collect()}
    names = sorted(r.name for r in nodes.collect())
    want = power_iteration(names, [tuple(r) for r in edges.collect()])
    assert set(got) == set(want) == {"ana", "bo", "cy", "dee", "ghost", "eve"}
    assert sum(got.values()) == pytest.approx(1.0)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real_root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_components_of_real_documents(spark, real_root):
    from plover.plans import analyses

    tweets = spark.read.parquet(f"{real_root}/tweets.parquet").select("hashtags").collect()
    docs = [sorted({t for t in (r.hashtags or []) if t}) for r in tweets]
    nodes = {t for d in docs for t in d}
    edges = [(a, b) for d in docs for i, a in enumerate(d) for b in d[i + 1:]]
    want = union_find_components(nodes, edges)
    got = {r.tag: (r.component, r.component_size) for r in analyses.hashtag_cooccurrence_components(spark, real_root).collect()}
    assert got == want


def test_mention_rank_of_real_posts(spark, real_root):
    from plover.plans import analyses

    raw = spark.read.parquet(f"{real_root}/raw_tweets.parquet")
    nodes, edges = mentions.mention_graph(raw)
    want = power_iteration(sorted(r.name for r in nodes.collect()), [tuple(r) for r in edges.collect()])
    got = analyses.mention_influence_rank(spark, real_root).collect()
    assert {r.name for r in got} == set(want)
    for r in got:
        assert r.score == pytest.approx(want[r.name], abs=1e-9)
    ordered = sorted(got, key=lambda r: (-r.score, r.name))
    assert [r["rank"] for r in ordered] == list(range(1, len(got) + 1))
