"""Breakdowns of spend on a few rows, with every figure worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendmeter.operators import audits
from spendmeter.plans import curve, reports
from test_golden import contracts_df, usage_df

D = dt.date
PRICED = """contract_id long, usage_date date, workspace_id long, cloud string, record_type string,
    identity_metadata struct<run_as: string>, usage_metadata struct<cluster_id: string, warehouse_id: string, endpoint_name: string>,
    product_group string, sku_name string, usage_start_time timestamp, dbus decimal(18,6), list_cost_usd decimal(31,12),
    contract_cost_usd decimal(38,16)"""


@pytest.fixture(scope="module")
def priced(spark):
    def at(month, day, hour):
        return dt.datetime(2025, month, day, hour)

    rows = [  # all on Mondays
        (1, D(2025, 1, 6), 1, "AURORA", "ORIGINAL", (" Ann@x ",), ("c", "w", None), "JOBS", "A", at(1, 6, 0), "10", "10", "8"),
        (1, D(2025, 1, 13), 2, "AURORA", "ORIGINAL", ("ann@X",), (None, None, "e"), "JOBS", "B", at(1, 13, 23), "5", "10", "8"),
        (1, D(2025, 2, 3), 1, "BOREAL", "RETRACTION", (None,), None, "JOBS", "A", at(2, 3, 0), "-1", "-2", "-2"),
        (1, D(2025, 2, 3), 3, "BOREAL", "ORIGINAL", None, ("c", None, None), None, "A", at(2, 3, 5), None, None, None),
    ]
    text = spark.createDataFrame(rows, PRICED.replace("decimal(18,6)", "string").replace("decimal(31,12)", "string").replace("decimal(38,16)", "string"))
    return text.withColumns({"dbus": F.col("dbus").cast("decimal(18,6)"), "list_cost_usd": F.col("list_cost_usd").cast("decimal(31,12)"),
                             "contract_cost_usd": F.col("contract_cost_usd").cast("decimal(38,16)")})


def found(df, *columns):
    return set(df.select(*columns).toLocalIterator())


JAN, FEB = D(2025, 1, 1), D(2025, 2, 1)


@pytest.mark.parametrize(("report", "columns", "expected"), [
    (reports.spend_by_workspace, "workspace_id dbus list_cost_usd contract_cost_usd", {(1, 9, 8, 6), (2, 5, 10, 8), (3, None, None, None)}),
    (reports.workspace_ranking, "workspace_id rank", {(2, 1), (1, 2), (3, 3)}),
    (reports.spend_by_principal, "run_as contract_cost_usd dbus priced_rows", {("ann@x", 16, 15, 2), (None, -2, -1, 2)}),
    (reports.spend_by_compute_resource, "resource_type resource_id contract_cost_usd dbus",
     {("cluster", "c", 8, 10), ("warehouse", "w", 8, 10), ("endpoint", "e", 8, 5)}),
    (reports.spend_by_cloud, "cloud month list_cost_usd contract_cost_usd", {("AURORA", JAN, 20, 16), ("BOREAL", FEB, -2, -2)}),
    (reports.spend_by_record_type, "record_type priced_rows dbus contract_cost_usd", {("ORIGINAL", 3, 15, 16), ("RETRACTION", 1, -1, -2)}),
    (reports.month_over_month_growth, "product_group month spend prev_spend growth_pct",
     {("JOBS", JAN, 16, None, None), ("JOBS", FEB, -2, 16, -112.5), (None, FEB, None, None, None)}),
    (reports.weekday_spend_profile, "weekday contract_cost_usd active_days", {(1, 14, 3)}),
    (reports.hourly_usage_profile, "hour dbus contract_cost_usd", {(0, 9, 6), (5, None, None), (23, 5, 8)}),
    (reports.savings_by_month, "month list_cost_usd contract_cost_usd savings_usd", {(JAN, 20, 16, 4), (FEB, -2, -2, 0)}),
    (lambda p: reports.top_skus_per_group(p, 1), "product_group rank sku_name contract_cost_usd", {("JOBS", 1, "B", 8), (None, 1, "A", None)}),
], ids=lambda x: x.split()[0] if isinstance(x, str) else None)
def test_breakdown(priced, report, columns, expected):
    assert found(report(priced), *columns.split()) == expected


def spend(spark, *rows):
    df = spark.createDataFrame([(1, day, landed, cost) for day, landed, cost in rows], "contract_id long, usage_date date, ingestion_date date, cost int")
    return df.withColumn("contract_cost_usd", F.col("cost").cast("decimal(38,16)"))


def test_the_last_day_belongs_to_the_last_contract_year(spark):
    rows = spend(spark, *[(day, day, cost) for day, cost in ((D(2025, 12, 31), 5), (D(2026, 1, 1), 7), (D(2027, 1, 1), 1))])
    years = reports.contract_year_spend(rows, contracts_df(spark, years=2))
    assert found(years, "contract_year", "spend", "variance_usd") == {(1, 5, -695), (2, 8, -692)}


def test_run_rate_projects_the_day_the_commitment_runs_out(spark):
    # 100 in 10 days leave 630 of 730, which last 63 days more.
    rows = spend(spark, (D(2025, 1, 2), D(2025, 1, 2), 100), (D(2025, 1, 11), D(2025, 1, 11), 500))
    projected = curve.exhaustion_forecast_run_rate(rows, contracts_df(spark), D(2025, 1, 10))
    assert found(projected, "spent", "daily_rate", "exhaustion_date", "before_end") == {(100, 10, D(2025, 3, 14), True)}


def test_spend_that_landed_later_was_not_known(spark):
    rows = spend(spark, (D(2025, 1, 2), D(2025, 1, 31), 5), (D(2025, 1, 2), D(2025, 2, 1), 7))
    known = reports.spend_as_known_on(rows, contracts_df(spark), D(2025, 1, 31))
    assert found(known, "spent_known", "spent_total", "late_spend") == {(5, 12, 7)}


def test_landing_delays_fall_into_buckets(spark):
    # The quantity of each row is its delay in days.
    usage = usage_df(spark, [(D(2025, 1, 5), "JOBS", "A", "DBU", str(days)) for days in (-1, 0, 1, 2, 3, 7, 8, 30, 31)])
    late = usage.withColumn("ingestion_date", F.date_add("usage_date", F.col("usage_quantity").cast("int")))
    assert found(audits.late_arrival_report(late, contracts_df(spark)), "lag_bucket", "usage_rows", "dbus") == {
        ("negative", 1, -1), ("0", 1, 0), ("1", 1, 1), ("2", 1, 2), ("3-7", 2, 10), ("8-30", 2, 38), ("31+", 1, 31)}


def test_units_and_uncovered_usage(spark):
    usage = usage_df(spark, [(D(2025, 1, 1), "JOBS", "A", "DBU", "1"), (D(2026, 1, 1), "JOBS", "A", "dbu", "2"),
                             (D(2025, 1, 5), "JOBS", "A", "GB", None), (D(2024, 12, 31), "JOBS", "A", "DBU", "4"), (D(2026, 1, 2), "JOBS", "A", "GB", "8")])
    units = audits.unit_usage_summary(usage, contracts_df(spark))
    assert found(units, "usage_unit", "usage_rows", "quantity", "priced") == {("DBU", 1, 1, True), ("dbu", 1, 2, False), ("GB", 1, None, False)}
    uncovered = audits.uncovered_usage(usage, contracts_df(spark))
    assert found(uncovered, "account_id", "month", "usage_rows", "dbus", "has_contract") == {(10, D(2024, 12, 1), 1, 4, True)}
