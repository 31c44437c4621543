from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmeter.llm import vector_blocks
from spendmeter.llm.exact_search import highest_products, highest_scores
from spendmeter.llm.nearest_vectors import nearest, nearest_vectors
from spendmeter.llm.vector_blocks import usable_vectors


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", 7)


@pytest.fixture()
def many_tasks(spark):
    """Keep small shuffles spread over all their tasks, as those of a large table are."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def products(ids, vectors, queries, k):
    """(query, rank, id, score) by scoring everything."""
    out = []
    for q in queries:
        scores = [(-int(sum(int(a) * int(b) for a, b in zip(vectors[q], v))), i) for i, v in zip(ids, vectors) if i != ids[q]]
        out += [(ids[q], r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("scale", [2, 1000, 2**27])
def test_highest_products_match_brute_force(spark, small_blocks, scale):
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-scale, scale, (150, 5))
    vectors[40:90] = vectors[3]
    ids = rng.permutation(1000)[:150].tolist()
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in zip(ids, vectors)], "id long, vector array<double>")
    got = highest_products(rows.where(F.col("id").isin(ids[:20])), rows, 8).collect()
    assert sorted(map(tuple, got)) == products(ids, vectors.tolist(), range(20), 8)


def test_highest_products_over_many_blocks_and_tasks(spark, many_tasks):
    rng = np.random.default_rng(1)
    vectors, ids = rng.integers(-50, 50, (4000, 3)), list(range(4000))
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in zip(ids, vectors)], "id long, vector array<double>")
    got = highest_products(rows.where("id < 5"), rows, 8).collect()
    assert sorted(map(tuple, got)) == products(ids, vectors.tolist(), range(5), 8)


def test_fewer_rows_than_asked_for(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 5.0])], "id long, vector array<double>")
    assert sorted(map(tuple, highest_products(rows.where("id = 1"), rows).collect())) == [(1, 1, 2, 2), (1, 2, 3, 2)]
    assert [(r.vec_id, r.score) for r in nearest(rows.where("id = 1"), rows).orderBy("rank").collect()] == [(2, 1.0), (3, 26**0.5)]
    assert highest_products(rows.limit(0), rows).count() == highest_products(rows.limit(0), rows.limit(0)).count() == 0
    assert nearest(rows.limit(0), rows).count() == 0


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [1.0]), (8, [0.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>")
    assert sorted(r.id for r in usable_vectors(table, "vec_id", "v").collect()) == [1, 8]
    assert usable_vectors(table.limit(0), "vec_id", "v").count() == 0


def read(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    return [r.vec_id for r in rows], np.array([r.embedding for r in rows], np.float64)


def test_scores_of_the_table(spark, sf001):
    ids, vectors = read(spark, sf001)
    whole = np.floor(vectors * 64).astype(int).tolist()
    expected = products(ids, whole, [i for i, x in enumerate(ids) if x % 20 == 0], 20)
    assert sorted(map(tuple, highest_scores(spark, sf001).collect())) == expected


def test_recall_of_the_table(spark, sf001):
    ids, vectors = read(spark, sf001)
    got = {}
    for r in nearest_vectors(spark, sf001).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for i in (i for i, x in enumerate(ids) if x % 100 == 0):
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        true = [ids[j] for j in np.lexsort((ids, distance)) if j != i][:10]
        hits += len(set(true) & set(got[ids[i]]))
        assert len(got[ids[i]]) == 10 and all(s == distance[ids.index(j)] for j, s in got[ids[i]].items())
    assert hits >= 0.9 * 10 * len(got)


def test_recall_without_clusters_over_many_tasks(spark, many_tasks):
    vectors = 100 + np.random.default_rng(1).standard_normal((5000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    queries = range(0, 5000, 50)
    got = {(r.query_id, r.vec_id) for r in nearest(rows.where("id % 50 = 0"), rows).collect()}
    true = {(q, int(i)) for q in queries for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]}
    assert len(got) == len(true) and len(got & true) >= 0.95 * len(true)


def test_equal_vectors_are_ranked_by_id(spark):
    rows = [(i, [1.0, 1.0]) for i in range(50)] + [(i, [float(i), 0.0]) for i in range(50, 80)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest(table.where("id = 5"), table).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 0.0) for i in range(11) if i != 5]
