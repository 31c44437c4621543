"""Exact k-means over vectors of whole numbers that skips most distances.

Each vector remembers its nearest and its second-nearest centroid, the most that it can be away from the one and the
least that it can be away from all others. While these bounds tell the nearest centroid apart, nothing is computed.
Otherwise the search starts from the closer of the two remembered centroids and goes through that one's neighbours,
nearest first, up to where none can beat the second-best distance found so far; every better find shrinks that ball.
Bounds are doubles with some slack; distances are compared as whole numbers, so ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.llm.flat_text import giving_back
from spendmeter.llm.vector_blocks import matrix

#: Far more than the rounding errors of the bounds, far less than distances between different whole numbers matter.
SLACK = 1e-3
_STATE = "id long, vector array<long>, cluster int, second int, upper double, lower double"


class Centroids:
    """The centroids of one round, how far they lie apart and how far each has moved since the round before."""

    def __init__(self, values: np.ndarray, before: np.ndarray | None = None):
        self.values = values
        self.gaps = np.sqrt(((values[:, None] - values) ** 2).sum(axis=2))
        apart = self.gaps + np.diag(np.full(len(values), np.inf))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, :-1]
        #: A vector closer to its centroid than half the way to the next one has no closer centroid.
        self.safe = apart.min(axis=1) / 2
        self.moves = np.zeros(len(values)) if before is None else np.sqrt(((values - before) ** 2).sum(axis=1))
        self.other_moves = np.array([np.delete(self.moves, i).max(initial=0) for i in range(len(values))])

    def squares(self, vectors: np.ndarray, which: np.ndarray | int) -> np.ndarray:
        return ((vectors - self.values[which]) ** 2).sum(axis=1)

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the remembered centroids and bounds, which hold for the round before, up to date in place."""
        upper += self.moves[cluster]
        lower -= self.other_moves[cluster]

        def unclear(rows: np.ndarray) -> np.ndarray:
            return rows[upper[rows] + SLACK >= np.maximum(lower[rows], self.safe[cluster[rows]])]

        rows = unclear(np.arange(len(vectors)))
        upper[rows] = np.sqrt(self.squares(vectors[rows], cluster[rows]))
        rows = unclear(rows)
        if len(rows):
            cluster[rows], second[rows], upper[rows], lower[rows] = self._two_nearest(vectors[rows], cluster[rows], second[rows])

    def _two_nearest(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """The two nearest centroids and their distances, searched for from the closer of two given ones."""
        best, next_best = self.squares(vectors, first), self.squares(vectors, second)
        swap = (next_best < best) | (next_best == best) & (second < first)
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        best, next_best = np.where(swap, next_best, best), np.where(swap, best, next_best)
        start, tried, reach = first.copy(), second.copy(), np.sqrt(best)
        for center in np.unique(start).tolist():
            rows = np.flatnonzero(start == center)
            for other in self.neighbours[center].tolist():
                rows = rows[self.gaps[center, other] <= reach[rows] + np.sqrt(next_best[rows]) + SLACK]
                if not len(rows):
                    break
                new = rows[tried[rows] != other]
                found = self.squares(vectors[new], other)
                wins = (found < best[new]) | (found == best[new]) & (other < first[new])
                places = ~wins & ((found < next_best[new]) | (found == next_best[new]) & (other < second[new]))
                won, placed = new[wins], new[places]
                second[won], next_best[won] = first[won], best[won]
                first[won], best[won] = other, found[wins]
                second[placed], next_best[placed] = other, found[places]
        return first, second, np.sqrt(best), np.sqrt(next_best)


def _assign_all(state: DataFrame, centroids: Centroids) -> DataFrame:
    @giving_back
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kept = [np.array(batch[c]) for c in ("cluster", "second", "upper", "lower")]
                centroids.assign(matrix(pa.Table.from_batches([batch])), *kept)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], *map(pa.array, kept)], ["id", "vector", "cluster", "second", "upper", "lower"])

    return state.mapInArrow(assign, _STATE).checkpoint()


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, have another number of components or hold a null or a number that isn't finite are left out,
    as are rows without an id, and vectors so long that their squared distances might not fit 64 bits.
    """
    most = math.isqrt(2**62 // components) // 2 / scale
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) == components) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(usable & F.col("id").isNotNull())
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Group vectors around ``k`` centroids. Returns ``id``, ``cluster`` and the squared ``distance`` of each vector, and
    the centroids.

    ``vectors`` has ``id`` and ``vector``, whole numbers and all of one length, as ``whole_vectors`` makes them. The
    first centroids are the vectors with the smallest SHA-256 of seed and id. Each round moves every centroid to the
    mean of its vectors, rounded down; one without vectors stays. Ties go to the centroid with the smaller number.
    With fewer vectors than ``k`` there are as many centroids as vectors. Repeated rows all count.

    A round reads the vectors once for the assignment and once for the sums, which Spark adds up by centroid, so only
    ``k`` rows reach the Spark driver. Every round is checkpointed: a lost executor costs one round.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r["vector"] for r in vectors.orderBy(draw, "vector").limit(k).select("vector").collect()]
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = Centroids(np.array(first, np.int64))
    unknown = [F.lit(0).alias("cluster"), F.lit(min(1, len(first) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state = vectors.select("id", "vector", *unknown)
    for _ in range(rounds):
        state = _assign_all(state, centroids)
        sums = [F.sum(F.col("vector")[i]) for i in range(len(first[0]))]
        values = centroids.values.copy()
        for cluster, n, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
            values[cluster] = [x // n for x in total]
        moved = (values != centroids.values).any()
        centroids = Centroids(values, centroids.values)
        if not moved:  # all further rounds would repeat this one
            break
    final = F.lit(0).cast("long")
    state = _assign_all(state, centroids)
    own = F.element_at(F.array(*[F.array(*[F.lit(x) for x in c]) for c in centroids.values.tolist()]), F.col("cluster") + 1)
    distance = F.aggregate(F.zip_with("vector", own, lambda x, c: (x - c) * (x - c)), final, lambda total, x: total + x)
    return state.select("id", "cluster", distance.alias("distance")), centroids.values.tolist()


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of 64 components, in 1,024ths, with its cluster, its squared distance from the centroid, the sums of
    these over the cluster and over all vectors, and a digest of the centroid."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    assigned, centroids = cluster_vectors(whole_vectors(table, "vec_id", "embedding", 64, 1024))
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centroids)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
