"""Compare a set of query vectors with all rows of a vector table, one block of each at a time.

Both sides are dealt into blocks by a hash of their ids, and every pair of blocks is one group of a cogrouped
Arrow function. So no task and no broadcast ever holds more than two blocks, whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
ROW_BLOCK = 1024


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` in double precision. Vectors that are null or empty, hold a null or a number that isn't
    finite, or have fewer or more components than most are left out, as are rows without an id."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("_n"), finite.alias("_good"))
    good = good.where(F.col("id").isNotNull() & (F.col("_n") > 0) & F.col("_good"))
    usual = good.groupBy("_n").count().orderBy(F.desc("count"), "_n").first()
    return good.where(F.col("_n") == (usual["_n"] if usual else 0)).select("id", "vector")


def pair_blocks(queries: DataFrame, rows: DataFrame, compare, schema: str, row_block: int = ROW_BLOCK) -> DataFrame:
    """Apply ``compare(queries, rows)``, which takes and returns Arrow tables, to every pair of blocks.

    The two block numbers need one type: Spark deals groups to tasks by a hash that differs between int and long, and
    the halves of a pair must meet in one task.
    """
    query_blocks, row_blocks = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (rows, row_block)))

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("_own")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_other")

    left = queries.select("*", block(query_blocks), every(row_blocks)).groupBy("_own", "_other")
    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])  # both sides may come from one table
    right = rows.select("*", block(row_blocks), every(query_blocks)).groupBy(F.col("_other"), F.col("_own"))
    return left.cogroup(right).applyInArrow(compare, schema)


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    values = table[column].combine_chunks().flatten()
    return np.asarray(values).reshape(len(table), -1)


def own_row(queries: pa.Table, rows: pa.Table) -> np.ndarray:
    """True where a query meets itself."""
    return np.asarray(queries["id"])[:, None] == np.asarray(rows["id"])[None, :]
