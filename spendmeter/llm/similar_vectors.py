"""Groups of near-duplicate vectors, found by p-stable hashing and checked by their exact cosine.

Normalised vectors are projected on random directions, and each projection is cut into steps of one width. Vectors that
agree in a whole row of such steps share a bucket of that table. Close vectors agree far more often than others do, and
with several tables nearly every similar pair meets in one. Only vectors in shared buckets are compared.

Equal vectors count as one with several copies. A large bucket is cut into blocks, and each pair of blocks is compared on
its own, so no task holds a whole group. A pair that shares several buckets counts in the first. Blocks return sums of
links and one tie per vector, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.llm.components import connected_groups
from spendmeter.llm.flat_text import giving_back, mix
from spendmeter.llm.vector_blocks import matrix

WIDTH = 2.0
BLOCK = 512
TASK_ROWS = 8192
_DEALS = 64


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """How likely two vectors at ``distance`` fall into one step of a random projection."""
    steps = width / distance
    beyond = math.erfc(steps / math.sqrt(2))
    return 1 - beyond - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-(steps**2) / 2))


def table_sizes(vectors: int, least: float, recall: float) -> tuple[int, int]:
    """How many projections a table has, so that of ``vectors`` unrelated ones a tenth share a bucket at most, and how
    many tables find pairs at the ``least`` cosine with a chance of ``recall``."""
    projections = math.ceil(math.log(10 * max(1, vectors)) / -math.log(meeting_chance(math.sqrt(2))))
    meeting = meeting_chance(math.sqrt(2 - 2 * least)) ** projections if least < 1 else 0.9
    return projections, math.ceil(math.log(1 - recall) / math.log1p(-meeting))


class Hashing:
    """The buckets of vectors in each of several tables; equal settings always give equal buckets."""

    def __init__(self, projections: int, tables: int, seed: int = 0):
        self.projections, self.tables, self.seed = projections, tables, seed

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """A row per normalised vector, with its bucket in each table."""
        draw = np.random.default_rng([self.seed, unit.shape[1]])
        directions = draw.standard_normal((unit.shape[1], self.tables * self.projections))
        steps = np.floor(unit @ directions / WIDTH + draw.random(directions.shape[1])).astype(np.int64).astype(np.uint64)
        found = np.tile(np.arange(self.tables, dtype=np.uint64), (len(unit), 1))
        for step in np.moveaxis(steps.reshape(len(unit), self.tables, self.projections), 2, 0):
            found = mix(found * np.uint64(0x9E3779B97F4A7C15) + step)
        return found.view(np.int64)


def _unit(table: pa.Table) -> np.ndarray:
    vectors = matrix(table).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme numbers would not be finite
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _bucket_rows(distinct: DataFrame, hashing: Hashing) -> DataFrame:
    """``id``, ``nth`` table and ``bucket`` for each vector and table."""

    @giving_back
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["components"])
            for size in np.unique(sizes):
                part = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
                found = hashing.buckets(_unit(part))
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(np.repeat(np.asarray(part["id"]), hashing.tables)),
                    "nth": pa.array(np.tile(np.arange(hashing.tables, dtype=np.int32), len(part))),
                    "bucket": pa.array(found.ravel()),
                })

    return distinct.select("id", "vector", "components").mapInArrow(buckets, "id long, nth int, bucket long")


def _compare(hashing: Hashing, least: float):
    """Compare the vectors of each bucket, or of each pair of its blocks."""

    @giving_back
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("nth", "bucket", "low", "high", "id")])
        unit = _unit(rows)
        buckets = hashing.buckets(unit)
        ids, copies, own, nth, low, high = (np.asarray(rows[c]) for c in ("id", "copies", "own", "nth", "low", "high"))
        group = np.stack([nth, np.asarray(rows["bucket"]), low, high])
        bounds = np.append(np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))), len(rows))
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            some = slice(start, end)
            linked = unit[some] @ unit[some].T >= least
            np.fill_diagonal(linked, False)
            if low[start] != high[start]:
                linked &= own[some, None] != own[None, some]
            if not linked.any():
                continue
            for earlier in range(nth[start]):
                met = buckets[some, earlier]
                linked &= met[:, None] != met[None, :]
            links[some] = linked @ copies[some]
            at = np.arange(end - start)
            while True:
                least_tied = np.minimum(at, np.where(linked, at, len(at)).min(axis=1))
                if (least_tied == at).all():
                    break
                at = least_tied
            root[some] = start + at
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "tied_to": ids[root[found]], "links": links[found]})

    return compare


def linked_vectors(distinct: DataFrame, least: float, recall: float) -> DataFrame:
    """``id``, ``tied_to`` and ``links``: parts of each vector's number of links, and ties that connect its group.

    ``distinct`` has ``id``, ``vector``, its number of ``components`` and ``copies``, and is read several times.
    """
    hashing = Hashing(*table_sizes(distinct.count(), least, recall))
    rows = _bucket_rows(distinct, hashing)
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    shared = rows.groupBy("nth", "bucket").agg(F.count("*").alias("members")).where("members > 1").withColumn("blocks", blocks).checkpoint()
    tasks = -(-(shared.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 1) // TASK_ROWS)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = rows.join(shared, ["nth", "bucket"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("id", "nth", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    task = F.pmod(F.xxhash64("nth", "bucket", "low", "high"), F.lit(tasks))
    return met.join(distinct, "id").groupBy("components", task.alias("task")).applyInArrow(_compare(hashing, least), "id long, tied_to long, links long")


def similar_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` (the other vectors found with a cosine of ``least`` or more) and ``component_id``, the smallest
    id that links lead to.

    ``recall`` is the chance to find a pair right at ``least``; closer pairs are found more surely, equal vectors always.
    Vectors that are null, empty or zero or hold a null or a number that isn't finite have no links, nor do vectors
    with different numbers of components. Of rows with one id the least vector counts, and rows without an id are left out.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, vector).alias("vector")).where("id is not null")
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    # Two hashes tell vectors apart; copies are dealt out, so that a very common vector is not one task's work.
    deal = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2"), F.pmod(F.xxhash64("id"), F.lit(_DEALS)).alias("deal")]
    rows = rows.select("id", "vector", *deal).checkpoint()
    dealt = rows.where("vector is not null").groupBy("key", "key2", "deal").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    firsts = dealt.groupBy("key", "key2").agg(F.min("id").alias("id"), F.sum("copies").alias("copies")).checkpoint()
    distinct = rows.select("id", "vector", F.size("vector").alias("components")).join(firsts.select("id", "copies"), "id")
    links = linked_vectors(distinct, least, recall).checkpoint()
    groups = connected_groups(links.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (firsts.join(counts, "id", "left").join(groups, "id", "left").where("copies > 1 or links > 0")
             .select("key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("group", "id").alias("group")))
    found = dealt.select("key", "key2", "deal").join(found, ["key", "key2"])
    joined = rows.drop("vector").join(found, ["key", "key2", "deal"], "left")
    return joined.select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("group", "id").alias("component_id"))


def similar_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates, their group, and whether it is the one to keep."""
    found = similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
