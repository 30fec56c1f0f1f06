"""Clustering with bounds against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from pinpoint.llm.vector_clusters import cluster_vectors, drift_bounds


def brute_clusters(rows, clusters, rounds, size):
    """Assignments, squared distances and centroids in plain whole numbers."""
    units = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    firsts = sorted(units, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [units[i] for i in firsts]
    for moved in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(u, c)), n) for n, c in enumerate(centroids)) for i, u in units.items()}
        if moved < rounds:
            for n in range(len(centroids)):
                own = [units[i] for i in units if near[i][1] == n]
                centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    return {i: (n, d) for i, (d, n) in near.items()}, centroids


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * 0.3).astype(np.float32).tolist()) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(40)]  # many copies of one vector
    rows += [(1000, None), (1001, []), (1002, [1.0] * 5), (1003, [1.0] * 5 + [None]), (1004, [1.0] * 5 + [float("nan")]), (1005, [1.0] * 5 + [float("-inf")])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(4)
    found, described = cluster_vectors(table, size=6, clusters=15)
    wanted, centroids = brute_clusters(rows, 15, 5, 6)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == wanted
    clusters = {r["cluster"]: r for r in described.collect()}
    assert [clusters[n]["centroid"] for n in range(15)] == centroids
    assert [clusters[n]["inertia"] for n in range(15)] == [sum(d for c, d in wanted.values() if c == n) for n in range(15)]


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [2e9, -2e9])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, described = cluster_vectors(table, size=2, rounds=1)
    # Two centroids start at the same place; the second stays there without vectors.
    assert sorted(r["distance"] for r in found.collect()) == [0] * 4
    assert sorted(r["vectors"] for r in described.collect()) == [0, 1, 1, 2]
    found, described = cluster_vectors(table.limit(0), size=2)
    assert (found.count(), described.count(), found.columns) == (0, 0, ["vec_id", "cluster", "distance"])


def test_bounds_hold_and_are_tighter_than_the_full_drift():
    rng = np.random.default_rng(2)
    old = rng.normal(size=(8, 5)) * 4
    new, radii = old + rng.normal(size=(8, 5)), rng.uniform(0, 2, 8)
    bounds = drift_bounds(old, new, radii)
    away = rng.normal(size=(8, 20_000, 5))
    inside = old[:, None] + away / np.linalg.norm(away, axis=2, keepdims=True) * radii[:, None, None]
    nearer = np.stack([np.linalg.norm(inside - a, axis=2) - np.linalg.norm(inside - b, axis=2) for a, b in zip(old, new)], axis=2)
    nearer[np.arange(8), :, np.arange(8)] = 0
    assert (nearer.max(axis=(1, 2)) <= bounds).all()
    assert (bounds < np.linalg.norm(new - old, axis=1).max()).any()
