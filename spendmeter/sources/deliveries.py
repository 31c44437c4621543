"""Landing later usage deliveries on top of the usage table.

Each delivery is a Parquet file or folder. One that lacks a column of the usage table, or has it with another type, is
rejected whole. From the others, records that the table doesn't have yet are added.

A run takes all deliveries that no earlier run has logged, in one pass over the table's record ids. It writes their new
records in a folder of their own, then the log, and commits both with a progress marker. A run that is stopped and started
again overwrites what it wrote before, so no record is lost or doubled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.sources.file_schemas import list_files
from spendmeter.sources.schemas import USAGE_RECORDS
from spendmeter.sources.storage import join_path, read_marker, write_marker, write_table
from spendmeter.sources.tables import read_table

_CHECKS = "delivery string, accepted boolean, missing_columns array<string>, mistyped_columns array<string>"
_LOG = f"{_CHECKS}, delivered_rows long, new_records long"


def schema_faults(actual: T.StructType, expected: T.StructType) -> tuple[set[str], set[str]]:
    """The ``expected`` columns that ``actual`` lacks, and those that it has with another type. Nullability, the order of
    columns and further columns don't matter."""
    types = {f.name: f.dataType.simpleString() for f in actual.fields}
    missing = {f.name for f in expected.fields} - types.keys()
    return missing, {f.name for f in expected.fields if types.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString()}


def _checked(spark: SparkSession, paths: dict[str, str], expected: T.StructType) -> list[tuple[str, bool, list[str], list[str]]]:
    """Name, verdict and faults of each delivery. Every file counts, as Spark alone would take a folder's schema from one
    file and read a column that another one lacks as NULL."""
    files = [(name, r["path"]) for name, path in paths.items() for r in list_files(spark, path).select("path").collect()]
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda f: (f[0], schema_faults(spark.read.parquet(f[1]).schema, expected)), files))
    checks = []
    for name in paths:
        missing, mistyped = (sorted(set().union(*(faults[i] for own, faults in found if own == name))) for i in range(2))
        checks.append((name, not missing and not mistyped, missing, mistyped))
    return checks


def delivered_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    """The usage table that ``land_deliveries`` keeps under ``output_dir``: each record once."""
    marker = read_marker(spark, join_path(output_dir, "_progress"))
    if marker is None:
        return spark.createDataFrame([], USAGE_RECORDS)
    schema = T.StructType([*USAGE_RECORDS.fields, T.StructField("landing", T.LongType())])
    rows = spark.read.schema(schema).parquet(join_path(output_dir, "usage"))
    return rows.where(F.col("landing") <= marker["sequence"]).select(*USAGE_RECORDS.names)


def _new_records(known: DataFrame, deliveries: list[tuple[str, DataFrame]]) -> DataFrame:
    """The records of ``deliveries`` that are not ``known``, each as the first delivery has it, with that ``delivery``.

    The known ids are only looked up, so while the deliveries are small the table is not shuffled.
    """
    names = USAGE_RECORDS.names
    rows = reduce(DataFrame.union, [
        df.select(*names, F.lit(name).alias("delivery"), F.lit(place).alias("place")) for place, (name, df) in enumerate(deliveries)])
    first = rows.groupBy("record_id").agg(F.min_by(F.struct(*names, "delivery"), "place").alias("r")).select("r.*")
    present = known.select("record_id").join(rows.select("record_id"), "record_id", "left_semi")
    return first.join(present, "record_id", "left_anti").select(*names, "delivery")


def land_deliveries(spark: SparkSession, usage_path: str, deliveries: dict[str, str], output_dir: str) -> DataFrame:
    """Add the new records of ``deliveries`` (name to path, in the order in which they count) to the usage table.

    The first run copies the usage at ``usage_path`` to ``<output_dir>/usage``, each record once. Returns the log of all
    deliveries landed so far: ``delivery``, ``accepted``, ``missing_columns``, ``mistyped_columns``, ``delivered_rows`` and
    ``new_records``. A name that the log has is not read again.
    """
    progress, usage_dir, log_dir = (join_path(output_dir, name) for name in ("_progress", "usage", "deliveries"))
    marker = read_marker(spark, progress)
    if marker is None:
        usage = read_table(spark, usage_path, "usage_records").dropDuplicates(["record_id"])
        write_table(usage, join_path(usage_dir, "landing=0"), sort_by=("usage_date",))
        write_table(spark.createDataFrame([], _LOG), join_path(log_dir, "landing=0"))
        write_marker(spark, progress, {}, 0)
        marker = {"sequence": 0}
    landing = marker["sequence"] + 1
    log = spark.read.schema(f"{_LOG}, landing long").parquet(log_dir)
    landed = {r["delivery"] for r in log.where(F.col("landing") < landing).select("delivery").collect()}
    pending = {name: path for name, path in deliveries.items() if name not in landed}
    if pending:
        checks = _checked(spark, pending, USAGE_RECORDS)
        accepted = [(name, spark.read.parquet(pending[name])) for name, right, *_ in checks if right]
        part = join_path(usage_dir, f"landing={landing}")
        new = _new_records(delivered_usage(spark, output_dir), accepted) if accepted else spark.createDataFrame(
            [], T.StructType([*USAGE_RECORDS.fields, T.StructField("delivery", T.StringType())]))
        write_table(new, part, sort_by=("usage_date",))
        rows = reduce(DataFrame.union, [spark.read.parquet(path).select(F.lit(name).alias("delivery")) for name, path in pending.items()])
        counts = [df.groupBy("delivery").agg(F.count("*").alias(column))
                  for df, column in ((rows, "delivered_rows"), (spark.read.parquet(part), "new_records"))]
        entries = reduce(lambda a, b: a.join(b, "delivery", "left"), counts, spark.createDataFrame(checks, _CHECKS))
        write_table(entries.fillna(0, ["delivered_rows", "new_records"]).coalesce(1), join_path(log_dir, f"landing={landing}"))
        write_marker(spark, progress, {}, landing)
        log, landing = spark.read.schema(f"{_LOG}, landing long").parquet(log_dir), landing + 1
    return log.where(F.col("landing") < landing).drop("landing")
