"""Landing raw usage files into the clean usage table.

Each run lands the files that no earlier run has seen:

1. List the landing files and leave out those already logged with the same size and time. Check each new file against the
   declared usage schema. A file that lacks a declared column, or stores one with another type, is rejected whole and
   reported; it is never read with NULLs in its place.
2. Read the accepted files with the declared schema and keep one row per ``record_id`` that the table doesn't have yet
   (copies of a record are identical and share their usage day, so only the table's folders of those days are read). The
   rows are added in a folder of their own, partitioned by ``usage_date``; files of earlier runs stay as they are.
   Before writing, the rows are rebalanced on ``usage_date``: adaptive execution then splits a day holding a large share
   of the rows over several tasks and merges small days.

A progress marker commits a run after all its files are written. A run that is stopped and started again overwrites what it
wrote before, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.sources.file_schemas import check_files, list_files
from spendmeter.sources.schemas import USAGE_RECORDS
from spendmeter.sources.storage import join_path, read_marker, write_marker, write_table


def _landed(spark: SparkSession, usage_dir: str, runs: int) -> DataFrame:
    """The usage table as the first ``runs`` committed runs left it."""
    if not runs:
        return spark.createDataFrame([], USAGE_RECORDS)
    rows = spark.read.parquet(usage_dir).where(F.col("landing") < runs)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in USAGE_RECORDS.fields])


def land_usage_files(spark: SparkSession, landing_path: str, output_dir: str) -> DataFrame:
    """Land the new usage files under ``landing_path`` into ``<output_dir>/usage``; rejected files are reported in
    ``<output_dir>/rejected_files``, all files in ``<output_dir>/landed_files``. Returns the landed table."""
    progress, usage_dir = join_path(output_dir, "_progress"), join_path(output_dir, "usage")
    log_dir, rejected_dir = join_path(output_dir, "landed_files"), join_path(output_dir, "rejected_files")
    marker = read_marker(spark, progress)
    run = marker["sequence"] + 1 if marker else 0
    files = list_files(spark, landing_path)
    if run:
        known = spark.read.parquet(log_dir).where(F.col("landing") < run)
        files = files.join(known, ["path", "length", "modified"], "left_anti")
        if files.isEmpty():
            return _landed(spark, usage_dir, run)

    log_path = join_path(log_dir, f"landing={run}")
    write_table(check_files(spark, files, USAGE_RECORDS), log_path)
    log = spark.read.parquet(log_path)
    write_table(log.where("problem is not null"), join_path(rejected_dir, f"landing={run}"))
    accepted = [r["path"] for r in log.where("problem is null").select("path").collect()]
    rows = spark.createDataFrame([], USAGE_RECORDS)
    if accepted:
        rows = spark.read.schema(USAGE_RECORDS).parquet(*accepted).dropDuplicates(["record_id"])
    if accepted and run:
        days = [r[0] for r in rows.select("usage_date").distinct().collect()]
        before = _landed(spark, usage_dir, run).where(F.col("usage_date").isin(days)).select("record_id")
        rows = rows.join(before, "record_id", "left_anti").select(*USAGE_RECORDS.names)
    write_table(rows.hint("rebalance", "usage_date"), join_path(usage_dir, f"landing={run}"), partition_by=("usage_date",))
    write_marker(spark, progress, {"files": len(accepted)}, run)
    return _landed(spark, usage_dir, run + 1)
