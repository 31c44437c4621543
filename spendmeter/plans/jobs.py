"""Batch jobs that write tables: contract and usage validation, the priced ledger, the dashboard datasets and the
landing of raw usage files.

Each job takes the folder of input tables and an output folder (by default a folder per job and input under the
shared ``spark.checkpoint.dir``). Writes replace earlier output, so a rerun over the same input gives the same
tables, and a job stopped half-way is simply run again. Each job returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.operators import audits, contracts as contract_ops, price_history, pricing
from spendmeter.plans import curve, reports
from spendmeter.sources import deliveries, landing
from spendmeter.sources.file_schemas import list_files
from spendmeter.sources.storage import job_dir, join_path, read_if_present, write_table
from spendmeter.sources.tables import load_billing_tables, read_table, table_path

DASHBOARD_DATASETS = ("kpis", "cum", "monthly", "by_sku", "detail")


def _out(spark: SparkSession, job: str, tables_dir: str, output_dir: str | None) -> str:
    return output_dir or job_dir(spark, job, tables_dir)


def write_contract_checks(spark: SparkSession, contracts: DataFrame, out: str) -> tuple[str, str]:
    """Write valid contracts (with ``contract_end``) and the invalid ones with their reason; return both paths."""
    checked = contracts.join(contract_ops.contract_validation(contracts).drop("contract_end"), "contract_id", "left")
    valid_path = join_path(out, "valid_contracts")
    quarantine_path = join_path(out, "contract_quarantine")
    write_table(contract_ops.valid_contracts(contracts), valid_path)
    write_table(checked.where(~F.col("is_valid")).drop("is_valid"), quarantine_path)
    return valid_path, quarantine_path


def contract_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check contract terms: valid contracts go to one table, invalid ones with a reason to a quarantine table.

    Returns one row per contract: ``contract_id, is_valid, reason, contract_end`` (the end only when valid).
    """
    out = _out(spark, "contract_validation", tables_dir, output_dir)
    contracts = read_table(spark, table_path(tables_dir, "contracts"), "contracts")
    valid_path, quarantine_path = write_contract_checks(spark, contracts, out)
    valid = spark.read.parquet(valid_path).select(
        "contract_id", F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"), "contract_end"
    )
    invalid = spark.read.parquet(quarantine_path).select(
        "contract_id", F.lit(False).alias("is_valid"), "reason", F.lit(None).cast("date").alias("contract_end")
    )
    return valid.unionByName(invalid)


def usage_validation_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate raw usage rows: passing rows go unchanged to a clean table, breaking rows with every reason to a
    quarantine table. Returns the quarantined ``record_id, reasons``."""
    out = _out(spark, "usage_validation", tables_dir, output_dir)
    usage = read_table(spark, table_path(tables_dir, "usage_records"), "usage_records")
    checked = audits.validate_usage(usage)
    clean_path = join_path(out, "usage_clean")
    quarantine_path = join_path(out, "usage_quarantine")
    write_table(checked.where(F.size("reasons") == 0).drop("reasons"), clean_path)
    write_table(checked.where(F.size("reasons") > 0), quarantine_path)
    return spark.read.parquet(quarantine_path).select("record_id", "reasons")


def usage_ledger(spark: SparkSession, tables_dir: str, output_dir: str | None = None, unit: str = "DBU") -> DataFrame:
    """The ad-hoc ledger job: read the raw tables by declared schema, quarantine invalid contracts, and write every
    priced in-contract usage row with its contract's terms as the ``ledger`` table."""
    out = _out(spark, "usage_ledger", tables_dir, output_dir)
    t = load_billing_tables(spark, tables_dir)
    valid_path, _ = write_contract_checks(spark, t.contracts, out)
    valid = spark.read.parquet(valid_path)
    priced = pricing.priced_usage(t.usage, t.prices, valid, t.discounts, unit)
    ledger_path = join_path(out, "ledger")
    write_table(pricing.usage_ledger(priced, valid), ledger_path)
    return spark.read.parquet(ledger_path)


def build_dashboard_datasets(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    as_of: dt.date,
    limit: int = 100,
    unit: str = "DBU",
) -> dict[str, str]:
    """Write the five burn-down datasets for every valid contract; returns dataset name -> table path.

    Contracts are validated first and only valid ones are priced. The priced rows are written once and every
    dataset reads that table, so the usage scan and the three pricing joins run once, and the datasets' lineage
    starts at a committed table rather than at the raw usage.
    """
    t = load_billing_tables(spark, tables_dir)
    valid_path, _ = write_contract_checks(spark, t.contracts, output_dir)
    valid = spark.read.parquet(valid_path)
    priced_path = join_path(output_dir, "priced")
    write_table(pricing.priced_usage(t.usage, t.prices, valid, t.discounts, unit), priced_path)
    priced = spark.read.parquet(priced_path)
    datasets = {
        "kpis": reports.contract_kpis(priced, valid),
        "cum": curve.burn_curve(priced, valid, as_of),
        "monthly": reports.monthly_spend(priced),
        "by_sku": reports.product_spend(priced),
        "detail": reports.sku_detail(priced, limit),
    }
    paths = {}
    for name, df in datasets.items():
        paths[name] = join_path(output_dir, "datasets", name)
        write_table(df, paths[name])
    return paths


def dashboard_datasets(
    spark: SparkSession, tables_dir: str, as_of=None, limit: int = 100, output_dir: str | None = None
) -> DataFrame:
    """The dashboard build job. Returns ``dataset, row_count`` for the five written datasets."""
    out = _out(spark, "dashboard_datasets", tables_dir, output_dir)
    if as_of is None:
        usage = read_table(spark, table_path(tables_dir, "usage_records"), "usage_records")
        as_of = usage.agg(F.max("usage_date")).first()[0]
    paths = build_dashboard_datasets(spark, tables_dir, out, as_of, limit)
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        for name in DASHBOARD_DATASETS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def usage_landing_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land raw usage files into a clean usage table (see ``spendmeter.sources.landing``)."""
    out = _out(spark, "usage_landing_ingest", tables_dir, output_dir)
    return landing.land_usage_files(spark, table_path(tables_dir, "usage_records"), out)


def usage_delivery_intake(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the tables ``usage_delivery_<number>`` on top of the usage table, in the order of their numbers, and return the
    log of deliveries (see ``spendmeter.sources.deliveries``)."""
    out = _out(spark, "usage_delivery_intake", tables_dir, output_dir)
    files = read_if_present(spark, join_path(tables_dir, "usage_delivery_*"), lambda path: list_files(spark, path))
    found = {re.search(r"usage_delivery_(\d+)", r["path"]) for r in files.select("path").collect()} if files else set()
    names = sorted({m[0] for m in found if m}, key=lambda name: int(name.rsplit("_", 1)[1]))
    paths = {name: table_path(tables_dir, name) for name in names}
    return deliveries.land_deliveries(spark, table_path(tables_dir, "usage_records"), paths, out)


def price_history_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a price list with at most one price per SKU and day as the ``price_history`` table, and the price rows that
    are not needed for it as ``unused_prices``; returns the new price list."""
    out = _out(spark, "price_history_repair", tables_dir, output_dir)
    prices = read_table(spark, table_path(tables_dir, "list_prices"), "list_prices")
    deciding_path = join_path(out, "deciding_versions")
    write_table(price_history.deciding_versions(prices), deciding_path)
    deciding = spark.read.parquet(deciding_path)
    write_table(price_history.unused_prices(prices, deciding), join_path(out, "unused_prices"))
    history_path = join_path(out, "price_history")
    write_table(price_history.price_history(deciding), history_path)
    return spark.read.parquet(history_path)
