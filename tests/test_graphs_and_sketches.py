"""Graph jobs and sketches checked against brute-force computations on small inputs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from keyflow.operators import graph
from keyflow.plans.common import CLEAN_SQL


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
    return {n: find(n) for n in nodes}


def test_connected_components_small(spark):
    nodes = spark.createDataFrame([(n,) for n in range(1, 10)], "node long")
    # Repeated edges, a self loop, an edge in both directions and isolated nodes.
    pairs = [(1, 2), (2, 3), (3, 2), (5, 4), (6, 6), (8, 9), (8, 9), (9, 7)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == _union_find(range(1, 10), pairs)


def _exact_pagerank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1.0), 0.0)
    a = damping * (p + np.outer(np.ones(n), out == 0) / n) + (1 - damping) / n
    vals, vecs = np.linalg.eig(a)
    x = np.abs(vecs[:, np.argmax(vals.real)].real)
    return {node: x[ix[node]] / x.sum() for node in nodes}


def test_pagerank_matches_eigenvector(spark):
    # Node 4 has no out-edges; weights differ per edge.
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 4, 3.0), (2, 1, 0.5), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.pr for r in graph.pagerank(df).collect()}
    exact = _exact_pagerank(edges)
    assert set(got) == set(exact)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for node, value in exact.items():
        assert abs(got[node] - value) <= 1e-4 * value


def test_pagerank_reads_its_edges_once(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGE_LIST", 3)
    edges = [(1, b, float(b)) for b in range(2, 12)] + [(b, 1 + b % 4, 1.0) for b in range(2, 9)]
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(weight):
        read.add(1)
        return weight

    df = spark.createDataFrame(edges, "src long, dst long, weight double").select("src", "dst", counted("weight").alias("weight"))
    got = {r.node: r.pr for r in graph.pagerank(df).collect()}
    assert read.value == len(edges)
    exact = _exact_pagerank(edges)
    assert set(got) == set(exact)
    assert all(abs(got[node] - value) <= 1e-4 * value for node, value in exact.items())
