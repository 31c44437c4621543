"""A small hand-made contract with every result worked out by hand, plus its degenerate variants.

All rows here are made up for the test. One contract (id 1, account 10) starts 2025-01-01 for one year with 730
committed, so it ends 2026-01-01 and the plan rises by 2 a day; the report date is 2025-01-05.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendmeter.operators import audits, contracts as contract_ops, pricing
from spendmeter.plans import curve, reports
from spendmeter.sources.schemas import CONTRACTS, DISCOUNT_RATES, LIST_PRICES, SKU_DISCOUNT_RATES, USAGE_RECORDS

D = dt.date
AS_OF = D(2025, 1, 5)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def price_row(sku, start, end, default, effective):
    dec = (lambda v: None if v is None else Decimal(v))
    return (sku, "AURORA", "USD", "DBU", ts(start), None if end is None else ts(end),
            (dec(default), (None,), (dec(effective),)))


PRICES = [
    price_row("JOB_A", "2024-01-01 00:00:00", "2025-01-03 12:00:00", "0.50", "0.40"),
    price_row("JOB_A", "2025-01-03 12:00:00", None, "0.60", "0.60"),
    price_row("SQL_A", "2024-01-01 00:00:00", None, "1.00", "0.80"),
    price_row("NEW_A", "2024-01-01 00:00:00", None, "2.00", "2.00"),
    price_row("NUL_A", "2024-01-01 00:00:00", None, None, None),
]

# (usage_date, billing_origin_product, sku_name, usage_unit, usage_quantity)
USAGE = [
    (D(2024, 12, 31), "JOBS", "JOB_A", "DBU", "100"),
    (D(2025, 1, 1), "JOBS", "JOB_A", "DBU", "100"),
    (D(2025, 1, 3), "JOBS", "JOB_A", "DBU", "100"),
    (D(2025, 1, 3), "JOBS", "JOB_A", "DBU", "-10"),
    (D(2025, 1, 3), "SQL", "SQL_A", "GB", "999"),
    (D(2025, 1, 4), "SQL", "SQL_A", "DBU", "200"),
    (D(2025, 1, 4), "OTHER", "NEW_A", "DBU", "10"),
    (D(2025, 1, 4), None, "NEW_A", "DBU", "5"),
    (D(2025, 1, 5), "SQL", "GONE_A", "DBU", "50"),
    (D(2025, 1, 5), "SQL", "NUL_A", "DBU", "7"),
    (D(2026, 1, 1), "SQL", "SQL_A", "DBU", "1000"),
    (D(2026, 1, 2), "SQL", "SQL_A", "DBU", "1000"),
]


def usage_df(spark, rows=USAGE):
    full = []
    for i, (day, group, sku, unit, qty) in enumerate(rows):
        start = dt.datetime(day.year, day.month, day.day, 1, 0, 0)
        full.append(
            (f"r{i}", 10, 100, sku, "AURORA", start, start + dt.timedelta(hours=1), day, [], unit,
             None if qty is None else Decimal(qty), None, None, "ORIGINAL", day, group)
        )
    return spark.createDataFrame(full, USAGE_RECORDS)


def contracts_df(spark, start=D(2025, 1, 1), years=1, amount=730.0):
    return spark.createDataFrame([(1, 10, start, years, amount, 700.0, "USD", ts("2024-12-01 00:00:00"), None)], CONTRACTS)


def discounts_df(spark, rows=(("JOBS", "0.30"), ("SQL", "0.35"), ("APPS", "0.10"))):
    return spark.createDataFrame([(1, g, Decimal(p)) for g, p in rows], DISCOUNT_RATES)


@pytest.fixture()
def tables(spark):
    return (
        usage_df(spark),
        spark.createDataFrame(PRICES, LIST_PRICES),
        contracts_df(spark),
        discounts_df(spark),
    )


def priced_of(tables):
    return pricing.priced_usage(*tables)


def test_priced_rows(tables):
    rows = priced_of(tables).orderBy("usage_date", "record_id").collect()
    got = [(r.usage_date, r.product_group, r.list_cost_usd, r.contract_cost_usd) for r in rows]
    assert got == [
        (D(2025, 1, 1), "JOBS", Decimal("50"), Decimal("35")),
        (D(2025, 1, 3), "JOBS", Decimal("60"), Decimal("42")),
        (D(2025, 1, 3), "JOBS", Decimal("-6"), Decimal("-4.2")),
        (D(2025, 1, 4), "SQL", Decimal("200"), Decimal("130")),
        (D(2025, 1, 4), "OTHER", Decimal("20"), Decimal("20")),
        (D(2025, 1, 4), None, Decimal("10"), Decimal("10")),
        (D(2025, 1, 5), "SQL", None, None),
        (D(2026, 1, 1), "SQL", Decimal("1000"), Decimal("650")),
    ]
    schema = dict(priced_of(tables).dtypes)
    assert schema["list_cost_usd"] == "decimal(31,12)"
    assert schema["contract_cost_usd"] == "decimal(38,16)"


def test_kpis(tables):
    k = reports.contract_kpis(priced_of(tables), tables[2]).collect()[0]
    assert k.spent_to_date_usd == Decimal("882.8")
    assert k.list_cost_to_date_usd == Decimal("1334")
    assert k.remaining_usd == pytest.approx(-152.8)
    assert k.pct_consumed == 120.93
    assert k.avg_monthly_burn_usd == Decimal("72.36")
    assert (k.latest_usage_date, k.earliest_usage_date) == (D(2026, 1, 1), D(2025, 1, 1))
    assert k.contract_end == D(2026, 1, 1)


def test_burn_curve(tables):
    rows = curve.burn_curve(priced_of(tables), tables[2], AS_OF).collect()
    assert len(rows) == 15
    wide = {}
    for r in rows:
        wide.setdefault(r.usage_date, {})[r.series] = r.value_usd
    expected = {
        D(2025, 1, 1): (35, 0, 730),
        D(2025, 1, 2): (35, 2, 730),
        D(2025, 1, 3): (72.8, 4, 730),
        D(2025, 1, 4): (232.8, 6, 730),
        D(2025, 1, 5): (232.8, 8, 730),
    }
    for day, (actual, plan, budget) in expected.items():
        assert wide[day][curve.SERIES_ACTUAL] == pytest.approx(actual)
        assert wide[day][curve.SERIES_EXPECTED] == pytest.approx(plan)
        assert wide[day][curve.SERIES_BUDGET] == budget


def test_monthly_spend(tables):
    rows = {(r.month, r.product_group): (r.contract_cost_usd, r.dbus) for r in reports.monthly_spend(priced_of(tables)).collect()}
    assert rows == {
        (D(2025, 1, 1), "JOBS"): (Decimal("72.80"), Decimal("190.0")),
        (D(2025, 1, 1), "OTHER"): (Decimal("20.00"), Decimal("10.0")),
        (D(2025, 1, 1), "SQL"): (Decimal("130.00"), Decimal("207.0")),
        (D(2025, 1, 1), None): (Decimal("10.00"), Decimal("5.0")),
        (D(2026, 1, 1), "SQL"): (Decimal("650.00"), Decimal("1000.0")),
    }


def test_monthly_spend_ignores_session_time_zone(spark, tables):
    before = sorted(map(tuple, reports.monthly_spend(priced_of(tables)).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, reports.monthly_spend(priced_of(tables)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_product_spend(tables):
    rows = {r.product_group: r for r in reports.product_spend(priced_of(tables)).collect()}
    assert rows["SQL"].contract_cost_usd == Decimal("780.00") and rows["SQL"].dbus == Decimal("1207.0")
    assert rows["SQL"].avg_discount_pct == 35.0 and rows["SQL"].pct_of_total == 88.36
    assert rows["JOBS"].list_cost_usd == Decimal("104.00") and rows["JOBS"].pct_of_total == 8.25
    assert rows["OTHER"].avg_discount_pct == 0.0 and rows["OTHER"].pct_of_total == 2.27
    assert rows[None].pct_of_total == 1.13


def test_sku_detail(tables):
    rows = reports.sku_detail(priced_of(tables)).orderBy("rank").collect()
    got = [(r.rank, r.product_group, r.sku_name, r.avg_list_price, r.discount_pct, r.contract_cost_usd) for r in rows]
    assert got == [
        (1, "SQL", "SQL_A", Decimal("1.0000"), 35.0, Decimal("780.00")),
        (2, "JOBS", "JOB_A", Decimal("0.5667"), 30.0, Decimal("72.80")),
        (3, "OTHER", "NEW_A", Decimal("2.0000"), 0.0, Decimal("20.00")),
        (4, None, "NEW_A", Decimal("2.0000"), 0.0, Decimal("10.00")),
        (5, "SQL", "NUL_A", None, 35.0, None),
    ]


def test_variants(spark, tables):
    usage, prices, contracts, discounts = tables
    sku_rates = spark.createDataFrame([(1, "JOB_A", Decimal("0.50"))], SKU_DISCOUNT_RATES)
    by_sku = pricing.priced_usage(usage, prices, contracts, sku_rates, discount_key="sku_name")
    assert by_sku.agg(F.sum("contract_cost_usd")).first()[0] == Decimal("1282")
    promo = pricing.priced_usage(usage, prices, contracts, discounts, price_field=pricing.EFFECTIVE_PRICE)
    assert promo.agg(F.sum("contract_cost_usd")).first()[0] == Decimal("719.8")


def test_pace_and_top_up(tables):
    priced = priced_of(tables)
    pace = curve.burn_pace(priced, tables[2], AS_OF).collect()
    assert len(pace) == 5 and all(r.ahead_of_plan for r in pace) and not any(r.over_budget for r in pace)
    check = curve.top_up_check(priced, tables[2], AS_OF).first()
    assert check.first_over_budget_date is None and check.needs_top_up is False
    later = curve.top_up_check(priced, tables[2], D(2026, 6, 1)).first()
    assert later.first_over_budget_date == D(2026, 1, 1) and later.needs_top_up is False


def test_five_years_end_before_calendar_anniversary(spark):
    w = contract_ops.contract_windows(contracts_df(spark, start=D(2024, 1, 1), years=5)).first()
    assert w.contract_end == D(2028, 12, 30) and w.window_days == 365 * 5 + 1


def test_price_valid_within_one_day_never_applies(spark, tables):
    usage, prices, contracts, discounts = tables
    extra = spark.createDataFrame(
        [price_row("SQL_A", "2025-01-04 08:00:00", "2025-01-04 16:00:00", "9.00", "9.00")], LIST_PRICES
    )
    priced = pricing.priced_usage(usage, prices.unionByName(extra), contracts, discounts)
    assert priced.agg(F.sum("contract_cost_usd")).first()[0] == Decimal("882.8")


def test_repeated_price_or_discount_rows_repeat_usage(spark, tables):
    usage, prices, contracts, discounts = tables
    twice = prices.unionByName(prices.where(F.col("sku_name") == "SQL_A"))
    assert pricing.priced_usage(usage, twice, contracts, discounts).agg(F.sum("contract_cost_usd")).first()[0] == Decimal("1662.8")
    rates = discounts.unionByName(discounts.where(F.col("product_group") == "SQL"))
    assert pricing.priced_usage(usage, prices, contracts, rates).agg(F.sum("contract_cost_usd")).first()[0] == Decimal("1662.8")


def test_run_rate_over_one_day(spark, tables):
    _, prices, contracts, discounts = tables
    one_day = usage_df(spark, [r for r in USAGE if r[0] == D(2025, 1, 4)])
    k = reports.contract_kpis(pricing.priced_usage(one_day, prices, contracts, discounts), contracts).first()
    assert k.avg_monthly_burn_usd == Decimal("4800.00")


def test_no_usage(spark, tables):
    _, prices, contracts, discounts = tables
    empty = pricing.priced_usage(usage_df(spark, []), prices, contracts, discounts)
    k = reports.contract_kpis(empty, contracts).collect()
    assert len(k) == 1 and k[0].spent_to_date_usd is None and k[0].pct_consumed is None
    c = curve.burn_curve(empty, contracts, AS_OF).collect()
    assert len(c) == 15 and all(r.value_usd == 0 for r in c if r.series == curve.SERIES_ACTUAL)
    assert reports.monthly_spend(empty).count() == 0
    assert reports.product_spend(empty).count() == 0
    assert reports.sku_detail(empty).count() == 0


def test_rounding_after_summing(spark, tables):
    _, prices, contracts, discounts = tables
    tiny = usage_df(spark, [(D(2025, 1, 4), "A", "NEW_A", "DBU", "0.002"), (D(2025, 1, 4), "B", "NEW_A", "DBU", "0.002")])
    priced = pricing.priced_usage(tiny, prices, contracts, discounts)
    assert {r.contract_cost_usd for r in reports.product_spend(priced).collect()} == {Decimal("0.00")}
    assert reports.contract_kpis(priced, contracts).first().spent_to_date_usd == Decimal("0.008")


def test_report_date_before_start(tables):
    priced = priced_of(tables)
    early = D(2024, 12, 1)
    assert curve.burn_curve(priced, tables[2], early).count() == 0
    assert curve.burn_pace(priced, tables[2], early).count() == 0
    check = curve.top_up_check(priced, tables[2], early).first()
    assert check.first_over_budget_date is None and check.needs_top_up is False


def test_zero_total_share_is_null(spark, tables):
    _, prices, contracts, discounts = tables
    net_zero = usage_df(spark, [(D(2025, 1, 4), "SQL", "SQL_A", "DBU", "10"), (D(2025, 1, 4), "SQL", "SQL_A", "DBU", "-10")])
    rows = reports.product_spend(pricing.priced_usage(net_zero, prices, contracts, discounts)).collect()
    assert rows[0].pct_of_total is None


def test_ties_break_on_group_then_sku(spark, tables):
    _, prices, contracts, discounts = tables
    rows = [r if r[1] is not None else (r[0], None, r[2], r[3], "10") for r in USAGE]
    priced = pricing.priced_usage(usage_df(spark, rows), prices, contracts, discounts)
    top = reports.sku_detail(priced, limit=3).orderBy("rank").collect()
    assert [r.product_group for r in top] == ["SQL", "JOBS", "OTHER"]


def test_no_discounts_means_list_price(spark, tables):
    usage, prices, contracts, _ = tables
    none = spark.createDataFrame([], DISCOUNT_RATES)
    k = reports.contract_kpis(pricing.priced_usage(usage, prices, contracts, none), contracts).first()
    assert k.spent_to_date_usd == k.list_cost_to_date_usd == Decimal("1334")


def test_zero_amount_gives_null_share(spark, tables):
    usage, prices, _, discounts = tables
    zero = contracts_df(spark, amount=0.0)
    k = reports.contract_kpis(pricing.priced_usage(usage, prices, zero, discounts), zero).first()
    assert k.pct_consumed is None


def test_invalid_terms_are_quarantined(spark, tables):
    usage, prices, _, discounts = tables
    bad = contracts_df(spark, years=0).unionByName(
        contracts_df(spark, amount=-5.0).withColumn("contract_id", F.lit(2).cast("bigint"))
    )
    checks = {r.contract_id: (r.is_valid, r.reason) for r in contract_ops.contract_validation(bad).collect()}
    assert checks == {1: (False, "years_below_one"), 2: (False, "negative_amount")}
    assert pricing.priced_usage(usage, prices, bad, discounts).count() == 0


def test_unpriced_usage_is_reported(spark, tables):
    usage, prices, contracts, _ = tables
    reasons = {r.sku_name: r.reason for r in audits.unpriced_usage_audit(usage, prices, contracts).collect()}
    assert reasons == {"GONE_A": "sku_not_listed"}


def test_repeated_deliveries(spark):
    rows = USAGE[:3]
    usage = usage_df(spark, rows)
    copy = usage.where(F.col("record_id") == "r1")
    # A second delivery of r2 that differs only by a NULL swapped into another column.
    changed = usage.where(F.col("record_id") == "r2").withColumn("cloud", F.lit(None).cast("string"))
    report = {r.record_id: r for r in audits.repeated_delivery_report(usage.unionByName(copy).unionByName(copy).unionByName(changed)).collect()}
    assert set(report) == {"r1", "r2"}
    assert (report["r1"].copies, report["r1"].identical, report["r1"].extra_quantity) == (3, True, Decimal("200"))
    assert (report["r2"].copies, report["r2"].identical, report["r2"].extra_quantity) == (2, False, Decimal("100"))


def test_calendars_ignore_daylight_saving(spark):
    # A made-up contract spanning the autumn and spring clock changes of a daylight-saving zone.
    contracts = contracts_df(spark, start=D(2024, 10, 1), years=1)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [r.usage_date for r in contract_ops.contract_calendar(contracts, D(2025, 6, 1)).orderBy("usage_date").collect()]
        empty = pricing.priced_usage(usage_df(spark, []), spark.createDataFrame(PRICES, LIST_PRICES), contracts, discounts_df(spark))
        snaps = [r.snapshot_date for r in curve.monthly_kpi_snapshots(empty, contracts, D(2025, 6, 1)).orderBy("snapshot_date").collect()]
        ahead = curve.spend_forecast(empty, contracts, D(2025, 6, 1)).select("usage_date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == [D(2024, 10, 1) + dt.timedelta(days=i) for i in range(len(days))]
    assert days[-1] == D(2025, 6, 1) and len(set(days)) == len(days)
    assert snaps[0] == D(2024, 10, 31) and snaps[-1] == D(2025, 6, 1) and len(snaps) == 9
    assert len(ahead) == (D(2025, 10, 1) - D(2025, 6, 1)).days and len({r.usage_date for r in ahead}) == len(ahead)
