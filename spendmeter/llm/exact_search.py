"""Exact search for the rows with the highest inner products, by distributed histogram selection.

All rows are scored in blocks, but no scores are kept. Each round counts, per query, how many scores fall into each of
some thousand intervals, and narrows the interval that holds the k-th highest score. Once that interval is a single
whole number, one more pass keeps the rows above it and as many of those at it as are missing, smallest ids first.

A block reports only its own k highest intervals: the k-th highest score of all is at least as high as that of any block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmeter.llm.vector_blocks import matrix, own_row, pair_blocks, usable_vectors

BINS = 4096
_NONE = -(2**62)


def _scores(queries: pa.Table, rows: pa.Table) -> np.ndarray:
    """Inner products as whole numbers; a query's score with itself is ``_NONE``."""
    q, r = matrix(queries), matrix(rows)
    # Doubles hold the sums exactly up to 2 ** 53; beyond that, 64-bit integers do.
    exact = np.abs(q).max(initial=0) * np.abs(r).max(initial=0) * q.shape[1] < 2**53
    scores = (q @ r.T).astype(np.int64) if exact else q.astype(np.int64) @ r.astype(np.int64).T
    scores[own_row(queries, rows)] = _NONE
    return scores


def _histogram(width: int):
    def count(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"id": pa.array([], pa.int64()), "bin": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        scores = _scores(queries, rows)
        low, high, missing = (np.asarray(queries[c])[:, None] for c in ("low", "high", "missing"))
        scores[(scores < low) | (scores > high)] = _NONE
        k = min(int(missing.max()), len(rows))
        least = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k, None]
        query, row = np.nonzero((scores >= least) & (scores != _NONE))
        bins = (scores[query, row] - low[query, 0]) // width
        pairs, n = np.unique(np.stack([query, bins]), axis=1, return_counts=True)
        return pa.table({"id": queries["id"].take(pa.array(pairs[0])), "bin": pa.array(pairs[1]), "n": pa.array(n, pa.int64())})

    return count


def _select(queries: pa.Table, rows: pa.Table) -> pa.Table:
    ids, found = np.asarray(rows["id"]), {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        order = np.argsort(ids, kind="stable")
        scores, ids = _scores(queries, rows)[:, order], ids[order]
        low, missing = np.asarray(queries["low"])[:, None], np.asarray(queries["missing"])[:, None]
        tied = scores == low
        query, row = np.nonzero((scores > low) | tied & (np.cumsum(tied, axis=1) <= missing))
        found = {"query_id": queries["id"].take(pa.array(query)), "vec_id": ids[row], "score": scores[query, row]}
    return pa.table({c: pa.array(x, pa.int64()) if not isinstance(x, pa.ChunkedArray) else x for c, x in found.items()})


def highest_products(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both inputs have an ``id`` and a ``vector`` of whole numbers, all of one length. A row with the query's own id is
    no candidate. Ties go to the smaller id; with fewer than ``k`` candidates all are returned.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    bound = F.ceil(norm * longest + 1).cast("long")
    state = queries.select("id", (-bound).alias("low"), bound.alias("high"), F.lit(k).cast("long").alias("missing"))
    width = max(1, math.ceil((2 * (queries.agg(F.max(norm)).first()[0] or 0.0) * longest + 4) / BINS))
    while True:
        counts = pair_blocks(queries.join(state, "id"), rows, _histogram(width), "id long, bin long, n long")
        falling = Window.partitionBy("id").orderBy(F.desc("bin"))
        above = F.sum("n").over(falling) - F.col("n")
        kth = (counts.groupBy("id", "bin").agg(F.sum("n").alias("n")).withColumn("above", above)
               .join(state, "id").where("above < missing").groupBy("id", "low", "missing").agg(F.min("bin").alias("bin"), F.max("above").alias("above")))
        low = F.col("low") + F.col("bin") * width
        state = kth.select("id", low.alias("low"), (low + width - 1).alias("high"), (F.col("missing") - F.col("above")).alias("missing")).checkpoint()
        if width == 1:
            break
        width = math.ceil(width / BINS)
    found = pair_blocks(queries.join(state, "id"), rows, _select, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all, by the inner product of components in 64ths."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = usable_vectors(table, "vec_id", "embedding")
    vectors = vectors.select("id", F.transform("vector", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    return highest_products(vectors.where("id % 20 = 0"), vectors)
