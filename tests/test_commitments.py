"""Spend drawn from overlapping contracts, the repaired price list and the causes of changes in spend, on cases worked
out by hand and against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from oracle import duck_rows
from spendmeter.operators import price_history, pricing
from spendmeter.plans import curve, drawdown, jobs, reports, runs
from spendmeter.plans.reference_sql import reference_sql
from spendmeter.sources.schemas import CONTRACTS, LIST_PRICES
from test_golden import price_row, ts, usage_df

D = dt.date


def contract(i, start, years, amount, account=10):
    return (i, account, start, years, amount, None, "USD", ts("2024-12-01 00:00:00"), None)


def draw(spark, usage, contracts, as_of):
    prices = spark.createDataFrame([price_row("A", "2020-01-01 00:00:00", None, "1", "1")], LIST_PRICES)
    table = spark.createDataFrame(contracts, CONTRACTS)
    rates = spark.createDataFrame([], "contract_id long, product_group string, discount_pct decimal(5,4)")
    rows = usage_df(spark, [(day, "JOBS", "A", "DBU", q) for day, q in usage])
    priced = pricing.priced_usage_of_accounts(rows.union(rows), prices, table, rates)
    found = drawdown.commitment_drawdown(priced, table, as_of).collect()
    return {r.contract_id: (int(r.drawn_usd), int(r.remaining_usd), int(r.overage_usd), r.exhausted_on) for r in found}


def test_overlapping_contracts_are_drawn_in_turn(spark):
    usage = [
        (D(2025, 1, 2), "60"),  # only the first contract runs
        (D(2025, 7, 1), "70"),  # 40 from the first, 30 from the renewal
        (D(2025, 7, 2), "-15"),  # a credit goes to the first, used up or not
        (D(2025, 7, 3), "20"),  # 15 from the first again, 5 from the renewal
        (D(2026, 3, 1), "100"),  # only the renewal runs: 15 left, 85 over
        (D(2026, 6, 1), "1"),  # after the report date
    ]
    contracts = [contract(2, D(2025, 6, 1), 1, 50.0), contract(1, D(2025, 1, 1), 1, 100.0), contract(3, D(2027, 1, 1), 1, 9.0)]
    assert draw(spark, usage, contracts, D(2026, 3, 31)) == {1: (100, 0, 0, D(2025, 7, 1)), 2: (50, 0, 85, D(2026, 3, 1))}


def test_contracts_without_usage_or_amount(spark):
    contracts = [contract(1, D(2025, 1, 1), 1, 0.0), contract(2, D(2025, 1, 1), 1, 5.0, account=11), contract(3, D(2025, 1, 1), 0, 5.0)]
    assert draw(spark, [], contracts, D(2025, 2, 1)) == {1: (0, 0, 0, D(2025, 1, 1)), 2: (0, 5, 0, None)}
    credited = draw(spark, [(D(2025, 1, 1), "-3"), (D(2025, 1, 5), "4")], contracts, D(2025, 2, 1))
    assert credited[1] == (0, 0, 1, D(2025, 1, 5))


def test_drawn_and_over_add_up_to_the_accounts_spend(spark, sf001, odd):
    for folder in (sf001, odd):
        _, rows = duck_rows(folder, reference_sql("account_spend_rollup"))
        spend = defaultdict(Decimal)
        for row in rows:
            spend[row[0]] += row[5] or 0
        total = defaultdict(Decimal)
        for r in runs.commitment_drawdown(spark, folder).collect():
            total[r.account_id] += r.drawn_usd + r.overage_usd
            assert r.remaining_usd >= 0 and r.overage_usd >= 0
        assert {a: x for a, x in total.items() if x} == {a: x for a, x in spend.items() if x}


def test_one_price_per_day(spark):
    rows = [
        price_row("A", "2025-01-01 00:00:00", "2025-03-01 00:00:00", "1", "1"),
        price_row("A", "2025-02-01 09:00:00", "2025-02-10 09:00:00", "2", "2"),  # overlaps; the later start counts
        price_row("A", "2025-03-01 00:00:00", "2025-04-01 00:00:00", "1", "1"),  # goes on at the old price
        price_row("A", "2025-02-01 09:00:00", "2025-02-05 09:00:00", "3", "1"),  # same start, higher price: never counts
        price_row("A", "2025-05-01 00:00:00", None, None, "4"),
        price_row("A", "2025-05-01 00:00:00", None, None, "4"),
        price_row("A", "2025-06-01 01:00:00", "2025-06-01 05:00:00", "9", "9"),  # starts and ends on one day
        price_row("B", "2025-06-01 01:00:00", "2025-05-01 05:00:00", "9", "9"),  # ends before it starts
    ]
    prices = spark.createDataFrame(rows, LIST_PRICES)
    deciding = price_history.deciding_versions(prices)
    found = sorted((r.valid_from, r.valid_to, r.list_price_usd and int(r.list_price_usd)) for r in price_history.price_history(deciding).collect())
    assert found == [(D(2025, 1, 1), D(2025, 2, 1), 1), (D(2025, 2, 1), D(2025, 2, 10), 2), (D(2025, 2, 10), D(2025, 4, 1), 1), (D(2025, 5, 1), None, None)]
    unused = price_history.unused_prices(prices, deciding).collect()
    assert sorted((r.sku_name, int(r.list_price_usd)) for r in unused) == [("A", 3), ("A", 9), ("B", 9)]


def test_usage_matches_exactly_one_repaired_price(spark, sf001, out_dir):
    history = jobs.price_history_repair(spark, sf001, out_dir)
    priced = runs.priced_usage(spark, sf001).select("record_id", "sku_name", "usage_date").distinct()
    matched = priced.alias("u").join(history.alias("p"), "sku_name").where("u.usage_date >= p.valid_from and (p.valid_to is null or u.usage_date < p.valid_to)")
    assert matched.groupBy("record_id").count().where("count <> 1").count() == 0
    assert matched.count() == priced.count()


def test_change_by_quantity_price_and_new_skus(spark):
    rows = [  # month, SKU, quantity, cost
        (D(2025, 1, 3), "A", "10", "20"), (D(2025, 1, 4), "GONE", "4", "8"),
        (D(2025, 2, 3), "A", "15", "45"), (D(2025, 2, 4), "NEW", "1", "7"),
        (D(2025, 4, 1), "A", "1", "1"), (D(2025, 4, 1), "A", "9", None),
    ]
    priced = spark.createDataFrame(
        [(1, day, sku, Decimal(q), c and Decimal(c)) for day, sku, q, c in rows],
        "contract_id long, usage_date date, sku_name string, dbus decimal(18,6), contract_cost_usd decimal(38,16)",
    )
    got = {r.month.month: tuple(map(float, r[2:])) for r in reports.spend_change_drivers(priced).collect()}
    # February: A has 5 more at 2 each and costs 1 more on 15; GONE no longer costs 8; NEW adds 7.
    assert got == {2: (24, 2, 15, 7), 3: (-52, -52, 0, 0), 4: (1, 0, 0, 1)}


def test_backtest_equals_forecasts_of_that_day(spark, sf0001):
    t = runs.load_billing_tables(spark, sf0001)
    priced = pricing.priced_usage(t.usage, t.prices, t.contracts, t.discounts).persist()
    tested = curve.forecast_backtest(priced, t.contracts, D(2025, 6, 30)).collect()
    for cutoff in sorted({r.cutoff_date for r in tested})[-3::2]:
        known = priced.where(priced.usage_date <= cutoff)
        ahead = curve.spend_forecast(known, t.contracts, cutoff).where(f"usage_date <= date'{cutoff}' + 30")
        trend = {r[0]: r[1] for r in ahead.groupBy("contract_id").sum("forecast_spend_usd").collect()}
        rate = {r.contract_id: r.daily_rate for r in curve.exhaustion_forecast_run_rate(known, t.contracts, cutoff).collect()}
        rows = [r for r in tested if r.cutoff_date == cutoff]
        assert rows
        for r in rows:
            assert abs(r.trend_usd - trend[r.contract_id]) < 1e-6 * (1 + abs(r.trend_usd))
            assert abs(r.run_rate_usd - 30 * rate[r.contract_id]) < 1e-6 * (1 + abs(r.run_rate_usd))
    priced.unpersist()


def test_late_usage_is_booked_in_the_first_open_month(spark):
    rows = [(D(2025, 1, 31), D(2025, 2, 5), "1"), (D(2025, 1, 31), D(2025, 2, 6), "2"), (D(2025, 1, 1), D(2025, 4, 5), "4"), (D(2025, 3, 1), D(2025, 3, 1), None)]
    priced = spark.createDataFrame([(1, used, landed, c and Decimal(c)) for used, landed, c in rows],
                                   "contract_id long, usage_date date, ingestion_date date, contract_cost_usd decimal(38,16)")
    got = {r.booked_month.month: tuple(map(int, r[2:])) for r in reports.monthly_close(priced).collect()}
    assert got == {1: (1, 0, 1), 2: (0, 2, 2), 3: (0, 4, 4)}
