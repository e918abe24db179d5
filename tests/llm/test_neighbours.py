"""Nearest neighbours against scores of all pairs, and recall of the curves alone."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.neighbours import curve_neighbours, hilbert_numbers, nearest_neighbours, usable

SCHEMA = "vec_id long, embedding array<float>"


def _vectors(n, dims=24, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dims))
    m = (centres[rng.integers(0, 30, n)] + 0.3 * rng.normal(size=(n, dims))).astype(np.float32)
    return m


def _expected(rows, k=20):
    ids, m = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = (m * m[i]).sum(axis=1)
        out[int(ids[i])] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score)) if j != i][:k]
    return out


def _check(found, expected):
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == expected.keys()
    for q, rows in expected.items():
        assert [v for v, _ in got[q]] == [v for v, _ in rows], q
        assert np.allclose([s for _, s in got[q]], [s for _, s in rows], rtol=1e-12)


def test_nearest_with_ties_and_unusable_vectors(spark):
    m = _vectors(3000)
    m[100:160] = m[40]  # many equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    odd = [(6000, None), (6020, [0.0] * 24), (6040, [math.nan] * 24), (6060, [None] + [1.0] * 23), (6080, [math.inf] * 24), (6100, []), (None, rows[0][1]), rows[20]]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("rank", F.lit("other")).withColumn("score", F.lit(1))
    _check(nearest_neighbours(df).collect(), _expected(rows))


def test_fewer_rows_than_neighbours(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(_vectors(7, 3))]
    _check(nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect(), _expected(rows))
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).collect() == []
    assert nearest_neighbours(spark.createDataFrame([(0, [1.0])], SCHEMA)).collect() == []


def test_recall_of_the_curves_alone(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(_vectors(20_000, seed=3))]
    expected = {(q, v) for q, found in _expected(rows).items() for v, _ in found}
    found = {(r.query_id, r.vec_id) for r in curve_neighbours(usable(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(found & expected) > 0.5 * len(expected)


def test_hilbert_numbers_visit_neighbouring_cells():
    side = 8
    cells = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    walk = cells[np.argsort(hilbert_numbers(cells, 3))]
    assert sorted(hilbert_numbers(cells, 3)) == list(range(side**3))
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
