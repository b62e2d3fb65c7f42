"""Graph algorithms against plain Python versions on small graphs built by the test."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest

from tavla.operators.graph import connected_components, pagerank, shortest_hops
from tavla.session import storage_root


def random_edges(seed: int, nodes: int, edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    out = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]
    out += out[: edges // 4]
    return out


def edge_frame(spark, edges):
    storage_root(spark)
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    edges = random_edges(seed, 60, 45) + [(100, 101), (101, 102), (200, 200)]
    got = {r["node"]: r["component"] for r in connected_components(edge_frame(spark, edges)).collect()}
    assert got == union_find(edges)


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(0, 80)]
    got = {r["node"]: r["component"] for r in connected_components(edge_frame(spark, edges)).collect()}
    assert set(got.values()) == {0} and len(got) == 81


def bfs(edges, origin):
    out = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
    seen = {origin: 0}
    queue = deque([origin])
    while queue:
        node = queue.popleft()
        for nxt in out.get(node, ()):
            if nxt not in seen:
                seen[nxt] = seen[node] + 1
                queue.append(nxt)
    return seen


@pytest.mark.parametrize("seed", [4, 5])
def test_hops_match_bfs(spark, seed):
    edges = random_edges(seed, 40, 70)
    origin = edges[0][0]
    got = {r["node"]: r["hops"] for r in shortest_hops(edge_frame(spark, edges), origin).collect()}
    assert got == bfs(edges, origin)


def test_hops_from_isolated_origin(spark):
    got = shortest_hops(edge_frame(spark, [(1, 2)]), 9).collect()
    assert [(r["node"], r["hops"]) for r in got] == [(9, 0)]


def dense_pagerank(edges, damping=0.85):
    edges = sorted(set(edges))
    nodes = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_deg = np.zeros(n)
    for a, _ in edges:
        out_deg[index[a]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - damping) / n) + damping * rank[out_deg == 0].sum() / n
        for a, b in edges:
            new[index[b]] += damping * rank[index[a]] / out_deg[index[a]]
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    return {node: rank[index[node]] for node in nodes}


def test_pagerank_matches_dense_power_iteration(spark):
    edges = random_edges(7, 30, 60) + [(50, 51)]
    expected = dense_pagerank(edges)
    got = {r["node"]: r["rank"] for r in pagerank(edge_frame(spark, edges)).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=1e-6)
