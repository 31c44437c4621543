"""Approximate search for the nearest vectors with a forest of hash prefixes.

Each tree gives every vector a string of 64 bits, the sides of random planes it lies on, and keeps the strings in a
sorted array. A query first descends each tree to the longest prefix it shares with any string. Then all trees ascend
together, one bit at a time, until the strings under the shared prefixes are candidates enough. Those are ranked by
their exact distance.

Every block of rows has its own forest and returns its best matches, so the whole table is indexed. Equal vectors are
indexed once, with all their ids, and so cannot crowd out other candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmeter.llm.vector_blocks import matrix, pair_blocks, usable_vectors

TREES = 16
CANDIDATES = 0.08
FOREST_ROWS = 4096
_BITS = 64


class Forest:
    """Sorted arrays of hash strings over the distinct vectors of a block."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self.vectors, self.middle = vectors, vectors.mean(axis=0)
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], _BITS))
        self.planes = planes
        strings = self.hash(vectors)
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.strings = [s[o] for s, o in zip(strings, self.order)]

    def hash(self, vectors: np.ndarray) -> list[np.ndarray]:
        bits = [(vectors - self.middle) @ p > 0 for p in self.planes]
        return [np.packbits(b, axis=1).view(">u8")[:, 0].astype(np.uint64) for b in bits]

    def candidates(self, queries: np.ndarray, least: int) -> np.ndarray:
        """A row per query, true for its candidates: at least ``least`` strings over all trees, where there are as many."""
        hashes = self.hash(queries)
        first, end = (np.zeros((len(self.strings), len(queries)), np.int64) for _ in range(2))
        open_queries = np.arange(len(queries))
        for free in range(_BITS + 1):  # bits below the shared prefix
            mask = np.uint64(2**free - 1)
            for t, (strings, own) in enumerate(zip(self.strings, hashes)):
                first[t, open_queries] = np.searchsorted(strings, own[open_queries] & ~mask, "left")
                end[t, open_queries] = np.searchsorted(strings, own[open_queries] | mask, "right")
            open_queries = open_queries[(end - first)[:, open_queries].sum(axis=0) < least]
            if not len(open_queries):
                break
        found = np.zeros((len(queries), len(self.vectors)), bool)
        for t, order in enumerate(self.order):
            for query in range(len(queries)):
                found[query, order[first[t, query] : end[t, query]]] = True
        return found


def _search(k: int, trees: int, share: float):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            ids = np.asarray(rows["id"])
            distinct, which = np.unique(matrix(rows), axis=0, return_inverse=True)
            by_vector = np.lexsort((ids, which.ravel()))
            bounds = np.searchsorted(which.ravel()[by_vector], np.arange(len(distinct) + 1))
            forest = Forest(distinct, trees)
            own = matrix(queries)
            found = forest.candidates(own, int(np.ceil(max(share * len(distinct), k + 1) * trees)))
            squares = (distinct**2).sum(axis=1)
            for query, vector, hits in zip(np.asarray(queries["id"]).tolist(), own, found):
                hits = np.flatnonzero(hits)
                near = squares[hits] - 2 * (distinct[hits] @ vector)
                if len(hits) > k + 1:  # the query itself may be among them; rounding may change places near the last one
                    last = np.partition(near, k)[k]
                    hits = hits[near <= last + 1e-9 * (1 + squares[hits].max() + vector @ vector)]
                distance = np.sqrt(((distinct[hits] - vector) ** 2).sum(axis=1))
                matches = [(d, i, query) for h, d in zip(hits, distance.tolist())
                           for i in ids[by_vector[bounds[h] : min(bounds[h + 1], bounds[h] + k + 1)]].tolist() if i != query]
                out += sorted(matches)[:k]
        score, vec_id, query_id = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    return search


def nearest(queries: DataFrame, rows: DataFrame, k: int = 10, trees: int = TREES, share: float = CANDIDATES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the Euclidean distance) of each query's ``k`` nearest
    vectors found, ties to the smaller id; all candidates where there are fewer.

    Both inputs have an ``id`` and a ``vector``, all of one length. A row with the query's own id is no candidate.
    ``share`` of a block's distinct vectors is what each tree gives on average: more of it, or more ``trees``, find more
    of the true neighbours.
    """
    found = pair_blocks(queries, rows, _search(k, trees, share), "query_id long, vec_id long, score double", FOREST_ROWS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector; zero vectors take no part."""
    vectors = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    return nearest(vectors.where("id % 100 = 0"), vectors)
