"""The physical plans: pricing reads usage once, pushes the unit filter and needed columns into the scan, uses hash
joins (no nested loops or Python), and reports aggregate before any window."""

from __future__ import annotations

import contextlib
import io

from spendmeter.operators import pricing
from spendmeter.plans import curve, reports, runs
from spendmeter.sources.tables import load_billing_tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _priced(spark, tables_dir):
    t = load_billing_tables(spark, tables_dir)
    return t, pricing.priced_usage(t.usage, t.prices, t.contracts, t.discounts)


def test_pricing_plan(spark, sf001):
    _, priced = _priced(spark, sf001)
    plan = _plan(priced)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan
    assert "EqualTo(usage_unit,DBU)" in plan
    assert "custom_tags" not in plan and "usage_metadata" not in plan


def test_report_aggregates_partially_before_shuffle(spark, sf001):
    _, priced = _priced(spark, sf001)
    plan = _plan(reports.monthly_spend(priced))
    assert "partial_sum" in plan


def test_curve_scans_usage_once(spark, sf001):
    t, priced = _priced(spark, sf001)
    df = curve.burn_curve(priced, t.contracts, "2026-06-30")
    plan = _plan(df)
    assert plan.count("usage_records.parquet") == 1
    assert "Expand" in plan and "Generate" in plan


def test_discount_comparison_scans_usage_once(spark, sf001):
    assert _plan(runs.discount_basis_comparison(spark, sf001)).count("usage_records.parquet") == 1


def test_outliers_do_not_shuffle_usage(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(runs.sku_quantity_outliers(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_only_covered_usage_is_deduplicated(spark, sf001):
    plan = _plan(runs.priced_usage_deduplicated(spark, sf001))
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(record_id", 1)
    assert "LeftSemi" in before_shuffle


def test_contract_span_prunes_day_partitions(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    path = out_dir + "/usage_by_day"
    t.usage.write.partitionBy("usage_date").parquet(path)
    usage = spark.read.parquet(path).select(*t.usage.columns)
    bounded = pricing.priced_usage(usage, t.prices, t.contracts, t.discounts)
    plain = pricing.priced_usage(usage, t.prices, t.contracts, t.discounts, prune_to_contract_span=False)
    plan = _plan(bounded)
    assert "PartitionFilters" in plan and "Subquery" in plan.split("PartitionFilters", 1)[1].split("\n", 1)[0]

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(bounded) == rows(plain)
