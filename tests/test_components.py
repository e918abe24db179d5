"""Connected components against a union-find."""

from __future__ import annotations

import random

from tillroll.operators.components import connected_components


def _expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def _found(spark, edges, kind="long"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, f"src {kind}, dst {kind}")).collect()}


def test_long_chain_is_one_component(spark):
    ids = list(range(301))
    random.Random(5).shuffle(ids)
    assert _found(spark, list(zip(ids, ids[1:]))) == dict.fromkeys(ids, 0)


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)]
    edges += edges[:20] + [(7, 7), (None, 1), (2, None)] + [(1000, i) for i in range(50)]
    assert _found(spark, edges) == _expected(edges)


def test_names_and_no_edges(spark):
    assert _found(spark, [("b", "a"), ("c", "b"), ("x", "y")], "string") == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert _found(spark, []) == {}
