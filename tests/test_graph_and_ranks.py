"""Connected components and global ranks against brute-force versions."""

from __future__ import annotations

import random

import pandas as pd

from tenderlens.functions.ranking import gapped_rank, ordered_positions
from tenderlens.operators import graph
from tenderlens.sources.tables import Store
from tests.conftest import data_dir


def _union_find(nodes, edges):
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
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # a long chain, the slowest case for label propagation
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 160)]
    df = spark.createDataFrame(edges + [(n, n) for n in nodes], "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == _union_find(nodes, edges)


def test_alias_clusters_match_union_find(spark):
    comps = Store(spark, data_dir("sf0.01")).companies
    rows = comps.select("stir", "canonical_name", "raw_names").collect()
    links = {}
    for r in rows:
        keys = ([("n", r["canonical_name"])] if r["canonical_name"] else []) + \
               [("a", a) for a in (r["raw_names"] or []) if a is not None]
        for k in keys:
            links.setdefault(k, []).append(r["stir"])
    edges = [(m[0], x) for m in links.values() for x in m[1:]]
    want = _union_find([r["stir"] for r in rows], edges)
    got = {r["stir"]: r["cluster_id"] for r in graph.alias_clusters(comps).collect()}
    assert got == want


def test_gapped_rank_matches_pandas(spark):
    rng = random.Random(3)
    vals = [rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r["id"]: r["r"] for r in gapped_rank(df, "v", "r", buckets=8).collect()}
    s = pd.Series(vals, dtype="float")
    want = s.rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert got == dict(enumerate(want.tolist()))


def test_ordered_positions_match_sort(spark):
    rng = random.Random(5)
    # A third of the rows share one value, which must still be split.
    rows = [(f"k{i:04d}", rng.choice([1, 2, 3, 10, 10, 20]) if i % 3 else 7) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = ordered_positions(df, "v", "k", "pos", running=["v"], partitions=6).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, want = 0, {}
    for i, (k, v) in enumerate(order, 1):
        running += v
        want[k] = (i, running)
    assert {r["k"]: (r["pos"], r["v_running"]) for r in out} == want
