"""Clusters against a plain k-means in Python integers, and the bound on moved centroids against samples."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from shopmart.llm import clusters

VECTORS = "vec_id long, embedding array<float>"


def _expected(rows, k, rounds, size):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        for n in range(len(centroids)):
            members = [kept[i] for i in kept if own[i] == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    last = {i: nearest(v) for i, v in kept.items()}
    return {
        i: (n, d, sum(e for e, m in last.values() if m == n), sum(e for e, _ in last.values()),
            hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in last.items()
    }


def test_equals_plain_k_means(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.4))) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + [(2000 + i, [0.0] * 6) for i in range(5)]
    rows += [(3000, None), (3001, []), (3002, [0.5] * 5), (3003, [0.5] * 5 + [None]), (3004, [float("nan")] * 6), (3005, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("cluster", F.lit("clashes")).withColumn("part", F.lit(0))
    got = clusters.cluster_vectors(table, clusters=7, rounds=6, dimensions=6).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _expected(rows, 7, 6, 6)
    assert len(got) == 465


def test_small_tables(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-9.0, 1e30])]
    got = {r.vec_id: (r.cluster, r.distance) for r in clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), dimensions=2).collect()}
    assert got[1] == got[2] and got[1][1] == got[3][1] == 0 and got[1][0] != got[3][0]
    assert clusters.cluster_vectors(spark.createDataFrame([], VECTORS), dimensions=2).count() == 0


def test_moved_centroids_come_no_nearer_than_bounded():
    rng = np.random.default_rng(2)
    looser = 0
    for _ in range(200):
        before = rng.normal(size=(4, 3)) * 3
        after = before + rng.normal(size=(4, 3)) * rng.choice([0, 0.1, 2])
        radii = rng.uniform(0, 3, size=4)
        bound = clusters.approach(before, after, radii)
        way = rng.normal(size=(500, 3))
        way /= np.linalg.norm(way, axis=1)[:, None]
        for i in range(4):
            points = before[i] + way * radii[i] * rng.uniform(0, 1, size=(500, 1)) ** 0.2
            for j in range(4):
                nearer = np.linalg.norm(points - before[j], axis=1) - np.linalg.norm(points - after[j], axis=1)
                assert nearer.max() <= bound[i, j] + 1e-9
                full = np.linalg.norm(after[j] - before[j])
                assert bound[i, j] <= full + 1e-12
                looser += bound[i, j] < 0.9 * full
    assert looser > 500
