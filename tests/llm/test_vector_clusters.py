from __future__ import annotations

import hashlib

import numpy as np
import pytest

from spendmeter.llm.vector_clusters import Centroids, cluster_vectors, vector_clusters, whole_vectors


def plain(ids, vectors, k, rounds):
    """Every distance in every round: clusters, squared distances and centroids."""
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))[:k]
    centroids = vectors[first].copy()
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        for c in range(len(centroids) if step < rounds else 0):
            own = vectors[cluster == c]
            if len(own):
                centroids[c] = [sum(column) // len(own) for column in own.T.tolist()]
    return cluster.tolist(), squares.min(axis=1).tolist(), centroids.tolist()


@pytest.mark.parametrize("k, high, size", [(8, 3, 2), (20, 1000, 6), (5, 2**25, 4), (1, 9, 3), (30, 2, 1)])
def test_matches_plain_k_means(spark, k, high, size):
    rng = np.random.default_rng(k)
    vectors = rng.integers(-high, high, (400, size))
    vectors[50:120] = vectors[7]
    ids = rng.permutation(5000)[:400].tolist()
    table = spark.createDataFrame(list(zip(ids, vectors.tolist())), "id long, vector array<long>").repartition(3)
    found, centroids = cluster_vectors(table, k)
    cluster, distance, means = plain(ids, vectors, k, 10)
    assert centroids == means
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == dict(zip(ids, zip(cluster, distance)))


def test_bounds_save_distances(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.concatenate([rng.integers(0, 50, (500, 4)) + 1000 * i for i in range(20)])
    state = [np.zeros(len(vectors), np.int32), np.ones(len(vectors), np.int32), np.full(len(vectors), np.inf), np.zeros(len(vectors))]
    centroids = Centroids(vectors[::500].copy())
    centroids.assign(vectors, *state)
    computed = []
    squares = Centroids.squares
    monkeypatch.setattr(Centroids, "squares", lambda self, some, which: computed.append(len(some)) or squares(self, some, which))
    Centroids(centroids.values + 1, centroids.values).assign(vectors, *state)
    assert sum(computed) == 0 and state[0].tolist() == np.repeat(np.arange(20), 500).tolist()


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.1]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [1.0]), (8, [1e30, 0.0]), (None, [1.0, 1.0]), (1, [0.5, -0.1])]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<float>, cluster int")
    whole = whole_vectors(table, "vec_id", "embedding", 2, 10)
    assert [(r.id, r.vector) for r in whole.collect()] == [(1, [5, -2])] * 2
    found, centroids = cluster_vectors(whole)
    assert found.count() == 2 and len(centroids) == 2
    found, centroids = cluster_vectors(whole.limit(0))
    assert found.count() == 0 and centroids == []


def test_clusters_of_the_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding is not null").collect()
    vectors = np.floor(np.array([r.embedding for r in rows], np.float64) * 1024).astype(np.int64)
    cluster, distance, centroids = plain([r.vec_id for r in rows], vectors, 8, 10)
    got = {r.vec_id: r for r in vector_clusters(spark, sf001).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == {r.vec_id: x for r, x in zip(rows, zip(cluster, distance))}
    for r in got.values():
        assert r.inertia == sum(distance) and r.cluster_inertia == sum(d for c, d in zip(cluster, distance) if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
