"""Neighbours against an exact search, in tables with and without structure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmart.llm import neighbours

VECTORS = "vec_id long, embedding array<float>"


def _exact(x, query, k):
    away = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
    away[query] = np.inf
    return [(int(i), float(away[i])) for i in np.lexsort((np.arange(len(x)), away))[:k]]


@pytest.mark.parametrize("kind", ["sphere", "copies", "uneven"])
def test_finds_nine_in_ten_neighbours(spark, monkeypatch, kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 24))
    if kind == "sphere":
        x /= np.linalg.norm(x, axis=1)[:, None]
    elif kind == "copies":  # a third of all rows are edited copies of one vector
        x[:2000] = x[0] + rng.normal(size=(2000, 24)) * 0.01
    else:
        x = x * rng.lognormal(size=(6000, 1)) + 100
    x = x.astype(np.float32)
    monkeypatch.setattr(neighbours, "SAMPLE", 300)
    monkeypatch.setattr(neighbours, "BLOCK", 200)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], VECTORS)
    queries = table.where("vec_id % 60 = 0")
    got = {}
    for r in neighbours.nearest_neighbours(table, queries, dimensions=24).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    expected = {q: _exact(x, q, 10) for q in range(0, 6000, 60)}
    assert got.keys() == expected.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in got)
    assert hits >= 0.9 * 10 * len(got)
    for q, near in got.items():
        assert len(near) == 10 and near == sorted(near, key=lambda n: (n[1], n[0]))
        assert all(np.isclose(score, np.linalg.norm(x[i].astype(float) - x[q].astype(float)), rtol=1e-12) for i, score in near)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, []), (7, [1.0]),
            (8, [float("nan"), 1.0]), (9, [None, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, VECTORS).withColumn("bucket", F.lit("clashes")).withColumn("bound", F.lit(0))
    got = neighbours.nearest_neighbours(table, table, dimensions=2).collect()
    far = 2**0.5
    assert sorted(map(tuple, got)) == [(1, 1, 2, far), (1, 2, 3, far), (2, 1, 3, 0.0), (2, 2, 1, far), (3, 1, 2, 0.0), (3, 2, 1, far)]
    empty = table.limit(0)
    assert neighbours.nearest_neighbours(empty, empty, dimensions=2).count() == 0
    assert neighbours.nearest_neighbours(table, empty, dimensions=2).count() == 0


def test_likeliest_buckets_come_first():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20_000, 8))
    tables = neighbours.Tables.fitted(x[:500], 1, 3, 1.0, 5)
    query, distance = x[0], 0.8
    visits = tables.visits(query, distance, 0.95)
    assert tables.buckets(query[None])[0, 0] in visits[:3]
    away = rng.normal(size=(20_000, 8))
    near = query + away / np.linalg.norm(away, axis=1)[:, None] * distance
    assert np.isin(tables.buckets(near)[:, 0], visits).mean() > 0.85
    assert len(tables.visits(query, 0.01, 0.95)) < len(visits)
