"""Clusters against a plain search over all centroids, odd vectors included."""

import hashlib
import math

import numpy as np

from sluice.llm import centroids as C

rng = np.random.default_rng(11)


def brute_force(rows, dims, clusters, rounds):
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        groups = [[] for _ in centers]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return sorted([(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], key=repr), centers


def check(spark, rows, dims, clusters, rounds=3):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found, centers = C.with_clusters(vectors, dims, clusters, rounds)
    expected, expected_centers = brute_force(rows, dims, clusters, rounds)
    assert sorted([(r.vec_id, r.cluster, r.distance) for r in found.collect()], key=repr) == expected
    assert centers.tolist() == expected_centers


def test_clusters_equal_a_full_search(spark):
    rows = [(i, [float(x) for x in rng.normal(0, 1, 6).astype(np.float32)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 600)] + [(7, rows[7][1]), (None, rows[3][1])]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [math.nan] * 6, [1.0] * 5 + [math.inf], [-math.inf] + [0.0] * 5]
    check(spark, rows + [(1000 + i, v) for i, v in enumerate(odd)], 6, 9)
    check(spark, rows[:4], 6, 9)
    check(spark, [(0, None)], 6, 9)


def test_ties_go_to_the_smaller_number():
    grid = np.array([[x, y] for x in (0, 2, 2, 0) for y in (2, 0)], np.int64)
    points = np.array([[x, y] for x in range(-1, 4) for y in range(-1, 4)], np.int64)
    number, distance = C.nearest(points, grid)
    away = ((points[:, None] - grid[None]) ** 2).sum(axis=2)
    assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()
