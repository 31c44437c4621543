"""Estimated counts, quantiles and heavy hitters checked against exact answers within their promised error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendmeter.plans import approx, reports, runs
from spendmeter.sources.tables import load_billing_tables
from spendmeter.operators import pricing


def _priced(spark, tables_dir, keep=()):
    t = load_billing_tables(spark, tables_dir)
    return pricing.priced_usage(t.usage, t.prices, t.contracts, t.discounts, keep=keep)


def test_distinct_workspaces_within_5_percent(spark, sf001):
    priced = _priced(spark, sf001, keep=("workspace_id",))
    est = approx.approx_distinct_workspaces(priced)
    exact = priced.groupBy("contract_id", F.trunc("usage_date", "month").alias("month")).agg(
        F.countDistinct("workspace_id").alias("exact")
    )
    rows = est.join(exact, ["contract_id", "month"], "full").collect()
    assert rows and all(r.exact is not None and r.workspaces_estimate is not None for r in rows)
    assert all(abs(r.workspaces_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_daily_principals_within_5_percent(spark, sf001):
    priced = _priced(spark, sf001, keep=("identity_metadata",))
    est = approx.approx_daily_active_principals(priced)
    exact = priced.groupBy("contract_id", "usage_date").agg(
        F.countDistinct(reports.normalized_principal()).alias("exact")
    )
    rows = est.join(exact, ["contract_id", "usage_date"], "full").collect()
    assert all(abs(r.principals_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def _rank_ok(values, v, q):
    """Some 1-based rank of value v in the sorted values lies within 1% of n from ceil(q n)."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_cost_quantiles_rank_error(spark, sf001):
    priced = _priced(spark, sf001)
    est = {(r.contract_id, r.product_group): r for r in approx.approx_row_cost_quantiles(priced).collect()}
    groups = {}
    costed = priced.where(F.col("contract_cost_usd").isNotNull())
    for r in costed.select("contract_id", "product_group", "contract_cost_usd").collect():
        groups.setdefault((r.contract_id, r.product_group), []).append(float(r.contract_cost_usd))
    assert set(est) == set(groups)
    for key, values in groups.items():
        row = est[key]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (key, q, v)


def test_quantity_outliers_threshold_rank(spark, sf001):
    usage = load_billing_tables(spark, sf001).usage
    out = approx.sku_quantity_outliers(usage)
    thresholds = {r.sku_name: r.threshold for r in out.select("sku_name", "threshold").distinct().collect()}
    per_sku = {}
    for r in usage.where(F.col("usage_quantity").isNotNull()).select("sku_name", "usage_quantity").collect():
        per_sku.setdefault(r.sku_name, []).append(r.usage_quantity)
    for sku, t in thresholds.items():
        values = per_sku[sku]
        n = len(values)
        lo = sum(1 for x in values if x < t) + 1
        hi = sum(1 for x in values if x <= t)
        target = math.ceil(0.999 * n)
        assert lo - (0.0005 * n + 1) <= target <= hi + (0.0005 * n + 1)
        above = sum(1 for x in values if x > t)
        assert out.where((F.col("sku_name") == sku)).count() == above


def test_top_jobs_bounds(spark, sf001):
    priced = _priced(spark, sf001, keep=("usage_metadata",))
    top = {(r.contract_id, r.job_id): r.contract_cost_usd for r in approx.top_jobs(priced).collect()}
    jobs = reports.spend_by_job(priced).collect()
    totals = {}
    for r in jobs:
        totals[r.contract_id] = totals.get(r.contract_id, 0) + float(r.contract_cost_usd or 0)
    for r in jobs:
        spend = float(r.contract_cost_usd or 0)
        total = totals[r.contract_id]
        if total <= 0:
            continue
        key = (r.contract_id, r.job_id)
        if spend >= 0.05 * total:
            assert key in top and abs(top[key] - spend) <= 0.01 * abs(spend)
        if spend < 0.04 * total:
            assert key not in top


def test_forecast_recovers_a_linear_trend(spark, sf001):
    # Flat-priced made-up usage: one row a day rising by one unit a day, so the least-squares line is exact.
    import datetime as dt
    from decimal import Decimal

    from spendmeter.plans import curve
    from spendmeter.sources.schemas import CONTRACTS, DISCOUNT_RATES, LIST_PRICES, USAGE_RECORDS

    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(10):
        day = start + dt.timedelta(days=i)
        t0 = dt.datetime(day.year, day.month, day.day, 1)
        rows.append((f"r{i}", 1, 1, "S", "AURORA", t0, t0, day, [], "DBU", Decimal(i + 1), None, None, "ORIGINAL", day, "JOBS"))
    usage = spark.createDataFrame(rows, USAGE_RECORDS)
    prices = spark.createDataFrame(
        [("S", "AURORA", "USD", "DBU", dt.datetime(2024, 1, 1), None, (Decimal("1"), (None,), (Decimal("1"),)))], LIST_PRICES
    )
    contracts = spark.createDataFrame([(7, 1, start, 1, 1000.0, 0.0, "USD", dt.datetime(2024, 1, 1), None)], CONTRACTS)
    priced = pricing.priced_usage(usage, prices, contracts, spark.createDataFrame([], DISCOUNT_RATES))
    fc = curve.spend_forecast(priced, contracts, start + dt.timedelta(days=9)).orderBy("usage_date").collect()
    assert len(fc) == 365 + 1 - 10
    assert fc[0].day_index == 10 and abs(fc[0].forecast_spend_usd - 11.0) < 1e-9
    assert abs(fc[1].projected_cumulative_usd - (55 + 11 + 12)) < 1e-6
    first_over = next(r for r in fc if r.projected_over_budget)
    assert first_over.projected_cumulative_usd > 1000 and all(
        r.projected_cumulative_usd <= 1000 for r in fc if r.usage_date < first_over.usage_date
    )


def test_registered_forecast_runs(spark, sf0001):
    df = runs.spend_forecast(spark, sf0001)
    assert df.columns == [
        "contract_id",
        "usage_date",
        "day_index",
        "forecast_spend_usd",
        "projected_cumulative_usd",
        "projected_over_budget",
    ]
    assert df.where(F.col("forecast_spend_usd") < 0).count() == 0
