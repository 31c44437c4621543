from __future__ import annotations

import numpy as np
import pytest

from spendmeter.llm import similar_vectors as module
from spendmeter.llm.similar_vectors import similar_vectors, similar_vectors_report


def brute_force(ids, vectors, least=0.95):
    """(links, smallest connected id) by comparing all pairs."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    for _ in ids:
        lower = np.minimum(group, np.where(linked, group, 2**62).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    return dict(zip(ids, zip(linked.sum(axis=1).tolist(), group.tolist())))


@pytest.mark.parametrize("block", [7, 512])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "TASK_ROWS", 300)
    rng = np.random.default_rng(block)
    vectors = rng.standard_normal((400, 24))
    vectors[20:110] = vectors[3] + 0.1 * rng.standard_normal((90, 24))  # near copies of one
    vectors[110:150] = vectors[4] * rng.integers(1, 5, (40, 1))  # exact and stretched copies
    for i in range(150, 190):  # a chain: neighbours are similar, its ends are not
        vectors[i] = vectors[i - 1] + 0.15 * rng.standard_normal(24)
    ids = rng.permutation(9999)[:400].tolist()
    table = spark.createDataFrame([(i, v.tolist(), 1, "k") for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, links int, key string")
    got = {r.id: (r.n_links, r.component_id) for r in similar_vectors(table, recall=1 - 1e-9).collect()}
    assert got == brute_force(ids, vectors)


def test_pairs_at_the_threshold_are_mostly_found(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((600, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    side = rng.standard_normal((600, 64))
    side -= (side * base).sum(axis=1)[:, None] * base
    side /= np.linalg.norm(side, axis=1)[:, None]
    close = 0.951 * base + np.sqrt(1 - 0.951**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, close]))]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("n_links = 1 and component_id = id % 600").count() >= 0.9 * 1200


def test_odd_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.0, 0.0]), (3, [0.0, -0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [None, 1.0]), (8, [1.0]), (9, [2.0]), (None, [1.0]),
            (10, [1.0, 0.0]), (11, [1e-30, 0.0]), (12, [1e30, 0.0]), (12, [1e30, 0.0]), (13, None), (13, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.id: (r.n_links, r.component_id) for r in similar_vectors(table, recall=1 - 1e-9).collect()}
    assert got == {i: (0, i) for i in (1, 2, 3, 4, 5, 6, 7, 13)} | {8: (1, 8), 9: (1, 8)} | {i: (2, 10) for i in (10, 11, 12)}
    assert similar_vectors(table.limit(0)).count() == 0


def test_report_of_the_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    got = similar_vectors_report(spark, sf001).collect()
    assert sorted(r.vec_id for r in got) == sorted(r.vec_id for r in rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
