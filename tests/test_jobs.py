"""Jobs that write tables: what they write, and that a rerun replaces rather than appends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spendmeter.plans import jobs, runs
from spendmeter.sources.tables import read_table, table_path


def test_dashboard_counts_match_reports_and_rerun_replaces(spark, sf001, out_dir):
    as_of = runs.latest_usage_date(read_table(spark, table_path(sf001, "usage_records"), "usage_records"))
    counts = {r.dataset: r.row_count for r in jobs.dashboard_datasets(spark, sf001, output_dir=out_dir).collect()}
    assert counts == {
        "kpis": runs.contract_kpis(spark, sf001).count(),
        "cum": runs.burn_curve(spark, sf001, as_of=as_of).count(),
        "monthly": runs.monthly_spend(spark, sf001).count(),
        "by_sku": runs.product_spend(spark, sf001).count(),
        "detail": runs.sku_detail(spark, sf001).count(),
    }
    again = {r.dataset: r.row_count for r in jobs.dashboard_datasets(spark, sf001, output_dir=out_dir).collect()}
    assert again == counts
    kpis = spark.read.parquet(os.path.join(out_dir, "datasets", "kpis"))
    assert kpis.count() == kpis.select("contract_id").distinct().count()


def test_contract_validation_splits_tables(spark, sf001, out_dir):
    result = jobs.contract_validation(spark, sf001, output_dir=out_dir).collect()
    valid = spark.read.parquet(os.path.join(out_dir, "valid_contracts"))
    quarantine = spark.read.parquet(os.path.join(out_dir, "contract_quarantine"))
    assert valid.count() == sum(r.is_valid for r in result)
    assert quarantine.count() == sum(not r.is_valid for r in result)
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert valid.where(F.col("contract_years") < 1).count() == 0


def test_usage_validation_writes_both_tables(spark, odd, out_dir):
    usage = read_table(spark, table_path(odd, "usage_records"), "usage_records")
    quarantined = jobs.usage_validation_quarantine(spark, odd, output_dir=out_dir)
    clean = spark.read.parquet(os.path.join(out_dir, "usage_clean"))
    assert clean.count() + quarantined.count() == usage.count()
    assert clean.columns == usage.columns
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_ledger_rerun_replaces(spark, sf0001, out_dir):
    first = jobs.usage_ledger(spark, sf0001, output_dir=out_dir).count()
    second = jobs.usage_ledger(spark, sf0001, output_dir=out_dir).count()
    assert first == second == runs.priced_usage(spark, sf0001).count()
