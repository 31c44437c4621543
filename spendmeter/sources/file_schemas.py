"""Checking the schema of every file of a Parquet table.

Spark takes a table's schema from one file and reads a column that another file lacks as NULL. Here each file's footer
is read in a Spark task, so thousands of files are checked in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    """Type equality that ignores nullability, recursing into structs and arrays."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        fields = {f.name: f.dataType for f in actual.fields}
        return all(f.name in fields and _same_type(fields[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_type(actual.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        # An instant stored without zone is read as TIMESTAMP_NTZ; both are accepted and normalised below.
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == declared


def check_schema(df: DataFrame, declared: T.StructType, required: tuple[str, ...], name: str) -> None:
    """Raise ``SchemaMismatch`` when a required column is absent, or any present declared column has another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {missing}")
    wrong = [
        f"{f.name}: {actual[f.name].simpleString()} instead of {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name in actual and not _same_type(actual[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: mistyped column(s) {wrong}")


def _check_files(declared: T.StructType, required: tuple[str, ...]):
    """The per-partition footer check, self-contained so it ships to executors by value."""

    def arrow_matches(actual, expected) -> bool:
        import pyarrow as pa

        if isinstance(expected, T.StructType):
            if not pa.types.is_struct(actual):
                return False
            fields = {actual.field(i).name: actual.field(i).type for i in range(actual.num_fields)}
            return all(f.name in fields and arrow_matches(fields[f.name], f.dataType) for f in expected.fields)
        if isinstance(expected, T.ArrayType):
            return (pa.types.is_list(actual) or pa.types.is_large_list(actual)) and arrow_matches(
                actual.value_type, expected.elementType
            )
        if isinstance(expected, T.DecimalType):
            return pa.types.is_decimal(actual) and (actual.precision, actual.scale) == (
                expected.precision,
                expected.scale,
            )
        checks = {
            T.StringType: lambda t: pa.types.is_string(t) or pa.types.is_large_string(t),
            T.LongType: pa.types.is_int64,
            T.IntegerType: pa.types.is_int32,
            T.DoubleType: pa.types.is_float64,
            T.DateType: pa.types.is_date32,
            T.TimestampType: pa.types.is_timestamp,
        }
        check = checks.get(type(expected))
        return bool(check and check(actual))

    def read_footer(path: str):
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        if path.startswith("file:"):
            return pq.read_schema(path[len("file:") :])
        if "://" in path:
            fs, inner = pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
            return pq.read_schema(inner, filesystem=fs)
        return pq.read_schema(path)

    def problem_of(path: str) -> str | None:
        try:
            schema = read_footer(path)
        except (OSError, ValueError) as exc:
            return f"unreadable: {type(exc).__name__}"
        names = set(schema.names)
        in_folders = {part.split("=")[0] for part in path.split("/") if "=" in part}
        missing = [name for name in required if name not in names | in_folders]
        if missing:
            return "missing column(s): " + ", ".join(missing)
        present = [f for f in declared.fields if f.name in names]
        wrong = [f.name for f in present if not arrow_matches(schema.field(f.name).type, f.dataType)]
        if wrong:
            return "mistyped column(s): " + ", ".join(wrong)
        return None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(problem=[problem_of(p) for p in batch["path"]])

    return run


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modified`` of each Parquet file under a folder, without reading any."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return files.load(path).select("path", "length", F.col("modificationTime").alias("modified"))


def _recheck(spark: SparkSession, checks: DataFrame, problem_of: Callable[[str], str | None]) -> DataFrame:
    unreadable = F.coalesce(F.col("problem").startswith("unreadable"), F.lit(False))
    paths = [r["path"] for r in checks.where(unreadable).select("path").collect()]
    if not paths:
        return checks
    with ThreadPoolExecutor(16) as pool:
        again = spark.createDataFrame(list(zip(paths, pool.map(problem_of, paths))), "path string, again string")
    problem = F.when(unreadable, F.col("again")).otherwise(F.col("problem"))
    return checks.join(again, "path", "left").select(*[c for c in checks.columns if c != "problem"], problem.alias("problem"))


def check_files(spark: SparkSession, files: DataFrame, declared: T.StructType, required: tuple[str, ...] | None = None) -> DataFrame:
    """``files``, as ``list_files`` gives them, with the schema ``problem`` of each (NULL when it conforms).

    A file must hold the ``required`` columns (by default all declared ones) and any other declared column in its
    declared type. Columns that folder names carry (``name=value``) count as present.

    Footers are read in Python tasks. Files in a store that only Spark can open are checked again through Spark's own
    reader, one small job each, several at a time. So check a file once and remember the result.
    """
    required = tuple(f.name for f in declared.fields) if required is None else required

    def problem_of(path: str) -> str | None:
        in_folders = {part.split("=")[0] for part in path.split("/") if "=" in part}
        try:
            check_schema(spark.read.parquet(path), declared, tuple(c for c in required if c not in in_folders), "file")
        except SchemaMismatch as exc:
            return str(exc).removeprefix("file: ")
        except (PySparkException, Py4JJavaError) as exc:
            return f"unreadable: {type(exc).__name__}"
        return None

    schema = T.StructType([*files.schema.fields, T.StructField("problem", T.StringType())])
    return _recheck(spark, files.mapInPandas(_check_files(declared, required), schema), problem_of)
