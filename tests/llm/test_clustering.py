"""Clusters of integer vectors against a plain computation over all of them."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from shopflow.llm.clustering import cluster_vectors, moved_dots

EMBEDDINGS = "vec_id long, embedding array<float>, label int, cluster string"  # ``cluster`` clashes with a column of the result


def _plain(rows, clusters, rounds):
    """The expected rows, by comparing every vector with every centroid in every round."""
    ids = [i for i, _ in rows]
    x = np.array([[math.floor(1024 * float(np.float32(c))) for c in v] for _, v in rows])
    digest = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    c = x[sorted(range(len(rows)), key=lambda r: (digest(ids[r]), x[r].tolist()))[:clusters]].copy()
    for left in range(rounds, -1, -1):
        apart = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        near = apart.argmin(axis=1)
        for k in range(len(c) if left else 0):
            if (near == k).any():
                c[k] = x[near == k].sum(axis=0) // (near == k).sum()
    least = apart.min(axis=1)
    text = lambda k: hashlib.sha256(",".join(map(str, c[k].tolist())).encode()).hexdigest()
    return sorted((i, int(k), int(d), int(least[near == k].sum()), int(least.sum()), text(k)) for i, k, d in zip(ids, near, least))


def _clustered(spark, rows, **more):
    table = spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0, "x") for i, v in rows], EMBEDDINGS)
    return sorted(tuple(r) for r in cluster_vectors(table, dimensions=6, **more).collect())


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, centres[i % 5] + rng.normal(size=6) * 0.3) for i in range(200)]
    rows += [rows[0], rows[1], (500, rows[2][1]), (501, [0.0] * 6), (502, [-0.0] * 6)]  # repeated rows and equal vectors
    assert _clustered(spark, rows) == _plain(rows, 8, 10)
    assert _clustered(spark, rows, clusters=3, rounds=1) == _plain(rows, 3, 1)


def test_vectors_that_cannot_be_compared_are_left_out(spark):
    good = [(1, [0.5] * 6), (2, [0.5] * 6), (3, [-0.001] * 6)]
    odd = [(4, None), (5, []), (6, [1.0] * 5), (7, [None] * 6), (8, [math.nan] * 6), (9, [math.inf, *[0.0] * 5]), (10, [1e30] * 6)]
    assert _clustered(spark, good + odd) == _plain(good, 8, 10)
    assert _clustered(spark, odd) == _clustered(spark, []) == []


def test_a_row_without_an_id_is_clustered(spark):
    assert [r[:3] for r in _clustered(spark, [(None, [0.25] * 6)])] == [(None, 0, 0)]


def test_only_changed_components_move_the_dot_products():
    rng = np.random.default_rng(4)
    vectors, old = rng.integers(-99, 99, (20, 6)), rng.integers(-99, 99, (3, 6))
    change = np.zeros((3, 6), np.int64)
    change[1, 2], change[2, 5] = 7, -4
    assert (moved_dots(vectors @ old.T, vectors, change) == vectors @ (old + change).T).all()
