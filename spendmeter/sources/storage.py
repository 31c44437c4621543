"""Where jobs write their tables, and the small commit markers that make reruns and restarts safe.

Jobs write Parquet tables under a folder the caller names. When none is named they use the cluster's shared folder,
``spark.checkpoint.dir``, read from the session; a machine-local folder would not survive the loss of an executor
or be visible to the others. Progress markers are tiny tables written after the data they vouch for, so a job
stopped between the two simply redoes its last step, and the step overwrites what it wrote before.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and (own := spark.sparkContext.getCheckpointDir()):
        configured = posixpath.dirname(own)  # Spark adds a folder for each application; state must outlive it
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster, or pass an output folder")
    return configured


def join_path(base: str, *parts: str) -> str:
    return posixpath.join(base, *parts) if "://" in base or base.startswith("file:") else os.path.join(base, *parts)


def input_key(*paths: str) -> str:
    """A short stable name for a set of inputs, so a rerun over the same inputs reuses (and replaces) its tables."""
    h = hashlib.sha1()
    for p in paths:
        h.update(os.path.abspath(p).encode() if "://" not in p else p.encode())
    return h.hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Default output folder of ``job`` over ``inputs``: ``<shared>/spendmeter/<job>/<input key>``."""
    return join_path(shared_dir(spark), "spendmeter", job, input_key(*inputs))


def read_if_present(spark: SparkSession, path: str, reader=None) -> DataFrame | None:
    """Read a committed table, or None when nothing has been written at ``path`` yet."""
    try:
        df = (reader or spark.read.parquet)(path)
        df.schema  # resolves the files now, so a missing table shows up here
        return df
    except AnalysisException:
        return None


MARKER_SCHEMA = T.StructType([T.StructField("state", T.StringType())])
MARKER_READ_SCHEMA = T.StructType([T.StructField("state", T.StringType()), T.StructField("n", T.LongType())])


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The latest committed progress marker under ``path`` (with its ``sequence``), or None before the first commit.

    Markers are appended as numbered sub-folders, each its own committed write, so an interrupted write never
    loses the previous marker.
    """
    df = read_if_present(spark, path, spark.read.schema(MARKER_READ_SCHEMA).json)
    if df is None:
        return None
    row = df.orderBy(df["n"].desc()).first()
    if row is None:
        return None
    state = json.loads(row["state"])
    state["sequence"] = row["n"]
    return state


def write_marker(spark: SparkSession, path: str, state: dict, sequence: int) -> None:
    """Commit progress marker number ``sequence`` (one JSON row); rewriting the same number replaces it."""
    spark.createDataFrame([(json.dumps(state, default=str),)], MARKER_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).json(join_path(path, f"n={sequence}"))


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()
) -> None:
    """Write (replace) a Parquet table. Spark removes the old table first, so a write that was stopped has to be repeated;
    jobs that keep state write to a new folder and commit it with a marker.

    ``sort_by`` sorts rows within each file (no shuffle), so Parquet row-group statistics let later reads that
    filter on those columns skip the row groups they do not need.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
