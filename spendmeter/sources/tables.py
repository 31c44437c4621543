"""Reading the billing tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.sources.file_schemas import SchemaMismatch, check_files, check_schema, list_files
from spendmeter.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Project ``df`` onto the declared columns it carries, in declared order and types.

    Declared columns the source lacks are not invented; unknown extra columns are dropped. Casting an already
    matching column is a no-op that Catalyst removes, so column pruning still reaches the Parquet scan.
    """
    present = set(df.columns)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields if f.name in present])


_conforming: set[tuple] = set()


def _check_each_file(spark: SparkSession, path: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if any file lacks a column or stores it with another type.

    Tables found right are remembered by their files' names, sizes and times, so their footers are read once a session.
    """
    files = list_files(spark, path)
    state = (name, *files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modified").cast("decimal(38,0)"))).first())
    if state[1] < 2 or state in _conforming:
        return
    first = check_files(spark, files, TABLE_SCHEMAS[name], REQUIRED_COLUMNS[name]).where("problem is not null").first()
    if first:
        raise SchemaMismatch(f"{name}: {first['problem']} in {first['path']}")
    _conforming.add(state)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one billing table (Parquet) and check each of its files against the declared schema."""
    df = spark.read.parquet(path)
    check_schema(df, TABLE_SCHEMAS[name], REQUIRED_COLUMNS[name], name)
    _check_each_file(spark, path, name)
    return conform(df, TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class BillingTables:
    """The five inputs of every spend report, as lazy DataFrames."""

    usage: DataFrame
    prices: DataFrame
    contracts: DataFrame
    discounts: DataFrame
    sku_discounts: DataFrame | None = None


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a folder of tables: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" not in tables_dir and not os.path.exists(candidate) and os.path.exists(os.path.join(tables_dir, name)):
        return os.path.join(tables_dir, name)
    return candidate


def load_billing_tables(spark: SparkSession, tables_dir: str, with_sku_discounts: bool = False) -> BillingTables:
    """Read the billing tables of one folder by their declared schemas."""

    def read(name: str) -> DataFrame:
        return read_table(spark, table_path(tables_dir, name), name)

    return BillingTables(
        usage=read("usage_records"),
        prices=read("list_prices"),
        contracts=read("contracts"),
        discounts=read("discount_rates"),
        sku_discounts=read("sku_discount_rates") if with_sku_discounts else None,
    )
