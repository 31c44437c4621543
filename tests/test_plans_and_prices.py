"""Spend against the plan, and checks of price and discount lists, on a few rows with every figure worked out by hand.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendmeter.operators import audits, contracts as contract_ops, pricing
from spendmeter.plans import approx, curve, reports
from spendmeter.sources.schemas import CONTRACTS, LIST_PRICES, SKU_DISCOUNT_RATES
from test_golden import contracts_df, discounts_df, price_row, ts, usage_df


def jan(day):
    return dt.date(2025, 1, day)


def found(df, *columns):
    return set(df.select(*columns).toLocalIterator())


def spend(spark, costs):
    """Priced rows of the given contract, day of January and cost."""
    df = spark.createDataFrame([(contract, jan(day), cost) for contract, day, cost in costs], "contract_id long, usage_date date, cost int")
    return df.withColumn("contract_cost_usd", F.col("cost").cast("decimal(38,16)"))


def contracts_of(spark, *rows):
    """Contracts of one year, given as id, account, start and amount."""
    return spark.createDataFrame([(i, account, start, 1, amount, None, "USD", ts("2024-12-01 00:00:00"), None) for i, account, start, amount in rows], CONTRACTS)


# Spend by day; the contract of 730 is planned to use 2 a day ------------------------------------------------------


def test_plan_starts_at_nothing(spark):
    plan = contract_ops.expected_burn_plan(contracts_df(spark), jan(3))
    assert found(plan, "usage_date", "expected_spend", "contract_budget") == {(jan(1), 0, 730), (jan(2), 2, 730), (jan(3), 4, 730)}


def test_crossings_go_both_ways_and_being_equal_is_not_ahead(spark):
    costs = spend(spark, [(1, 2, 5), (1, 4, 1), (1, 6, 10)])  # 5 is ahead of 2 and of 4; with 1 more it just equals the 6 planned by the 4th
    crossings = curve.pace_crossings(costs, contracts_df(spark), jan(7))
    assert found(crossings, "usage_date", "direction") == {(jan(2), "ahead"), (jan(4), "behind"), (jan(6), "ahead")}


def test_trailing_week_holds_seven_days(spark):
    costs = spend(spark, [(1, 1, 1), (1, 2, 2), (1, 8, 4), (1, 10, 100)])
    trailing = curve.rolling_7day_spend(costs, contracts_df(spark), jan(9))
    assert found(trailing, "usage_date", "trailing_7d") == {(jan(1), 1), *[(jan(d), 3) for d in range(2, 8)], (jan(8), 6), (jan(9), 4)}


def test_idle_days_pull_smoothed_spend_down(spark):
    smoothed = curve.smoothed_daily_spend(spend(spark, [(1, 1, 8), (1, 3, 2)]), contracts_df(spark), jan(3), alpha=0.5)
    assert found(smoothed, "usage_date", "daily_spend", "smoothed") == {(jan(1), 8, 8), (jan(2), 0, 4), (jan(3), 2, 3)}


def test_only_more_than_three_times_the_median_is_unusual(spark):
    # 14 days of 1 and 14 of 3 have a median of 2, so 6 on the 29th is not enough. The next day's median is 3.
    costs = [(1, day, 1 if day <= 14 else 3) for day in range(1, 29)] + [(1, 29, 6), (1, 30, 10)]
    unusual = curve.spend_anomaly_days(spend(spark, costs), contracts_df(spark), jan(31))
    assert found(unusual, "usage_date", "daily_spend", "baseline_median") == {(jan(30), 10, 3)}


def test_each_started_contract_has_one_status(spark):
    contracts = contracts_of(spark, (1, 1, jan(1), 730.0), (2, 1, jan(1), 730.0), (3, 1, jan(1), 730.0), (4, 1, jan(1), 365.0), (5, 1, jan(12), 1.0))
    summary = curve.portfolio_summary(spend(spark, [(1, 5, 800), (2, 5, 21), (3, 5, 20), (3, 12, 500)]), contracts, jan(11))
    assert found(summary, "status", "contracts", "committed_usd", "spent_usd") == {
        ("over_budget", 1, 730, 800), ("ahead", 1, 730, 21), ("on_or_behind", 2, 1095, 20)}


def test_leaderboard_ties_go_to_the_smaller_contract(spark):
    kpis = spark.createDataFrame([(1, 50.0, 1), (2, 109.59, 2), (3, 50.0, 3), (4, None, 4)], "contract_id long, pct_consumed double, spent_to_date_usd int")
    contracts = contracts_of(spark, *[(i, 10 * i, jan(1), 1.0) for i in range(1, 5)])
    board = reports.contract_burn_leaderboard(kpis, contracts, 2)
    assert found(board, "rank", "contract_id", "account_id", "pct_consumed") == {(1, 2, 20, 109.59), (2, 1, 10, 50)}


def test_tags_split_at_their_first_equals_sign(spark):
    tags = [([" Cost_Center = A=b ", "team"], 10), (["cost_center=A=b", "COST_CENTER= A=b"], 5), (None, 2), ([], None)]
    rows = spark.createDataFrame([(1, t, c) for t, c in tags], "contract_id long, custom_tags array<string>, cost int")
    priced = rows.withColumn("contract_cost_usd", F.col("cost").cast("decimal(38,16)"))
    assert found(reports.spend_by_tag(priced), "tag_key", "tag_value", "contract_cost_usd", "priced_rows") == {
        ("cost_center", "A=b", 15, 2), ("team", "", 10, 1), (None, None, 2, 2)}
    coverage = reports.tag_coverage(priced, contracts_of(spark, (1, 1, jan(1), 1.0), (2, 1, jan(1), 1.0)))
    assert found(coverage, "contract_id", "total_cost", "tagged_cost", "coverage_pct") == {(1, 17, 15, 88.24), (2, 0, 0, None)}


def test_contracts_that_share_a_day_overlap(spark):
    # A year of 365 days ends on the day that the renewal starts.
    contracts = contracts_of(spark, (2, 10, jan(1), 1.0), (1, 10, dt.date(2026, 1, 1), 1.0), (3, 10, dt.date(2027, 1, 2), 1.0), (4, 11, jan(1), 1.0))
    assert found(contract_ops.contract_renewal_overlaps(contracts), "account_id", "first_contract_id", "second_contract_id", "overlap_days") == {(10, 2, 1, 1)}


def test_a_credit_lowers_the_total_but_not_the_top_up(spark):
    # The contract is over, so nothing is projected: 800 of 730 were spent before 100 came back.
    forecast = curve.contract_forecast_top_up(spend(spark, [(1, 5, 800), (1, 10, -100)]), contracts_df(spark), dt.date(2026, 1, 1))
    assert found(forecast, "exhaustion_date", "projected_total_usd", "top_up_usd") == {(jan(5), 700, 70)}


def test_jobs_with_a_large_share(spark):
    costs = [(1, 40), (1, 50), (2, 7), (3, 3), (None, 900)]  # 100 belong to jobs
    rows = spark.createDataFrame([(1, (job,), cost) for job, cost in costs], "contract_id long, usage_metadata struct<job_id: long>, cost int")
    top = approx.top_jobs(rows.withColumn("contract_cost_usd", F.col("cost").cast("decimal(38,16)"))).collect()
    assert {r.job_id: r.contract_cost_usd for r in top} == {1: pytest.approx(90, rel=0.01), 2: pytest.approx(7, rel=0.01)}


def test_usage_counts_on_the_first_and_last_day_under_every_contract(spark):
    days = [dt.date(2024, 12, 31), jan(1), dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    usage = usage_df(spark, [(day, "JOBS", "A", "DBU", "1") for day in days] + [(jan(2), "JOBS", "A", "dbu", "1")])
    contracts = contracts_of(spark, (1, 10, jan(1), 1.0), (2, 10, dt.date(2026, 1, 1), 1.0), (3, 11, jan(1), 1.0))
    assert found(pricing.in_window_usage(usage, contracts), "contract_id", "record_id") == {(1, "r1"), (1, "r2"), (2, "r2"), (2, "r3")}


# Price and discount lists -----------------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        price_row("A", "2025-01-01 00:00:00", "2025-01-10 00:00:00", "2", "1.5"),
        price_row("A", "2025-01-09 08:00:00", None, "3", "3"),
        price_row("C", "2025-01-05 00:00:00", None, "4", "4"),
        price_row("C", "2025-01-07 00:00:00", None, None, None),
        price_row("C", "2025-01-07 00:00:00", None, None, None),
    ]
    return spark.createDataFrame(rows, LIST_PRICES)


def test_days_with_two_prices(spark, prices):
    usage = usage_df(spark, [(jan(day), "JOBS", sku, "GB", "1") for day, sku in ((8, "A"), (9, "A"), (9, "A"), (10, "A"), (6, "C"), (7, "C"))])
    assert found(audits.duplicate_price_matches(usage, prices), "sku_name", "usage_date", "versions", "usage_rows") == {("A", jan(9), 2, 2), ("C", jan(7), 3, 1)}
    pairs = audits.overlapping_price_versions(prices).select("sku_name", F.to_date("a_start"), F.to_date("b_start"), "overlap_days").collect()
    assert sorted(map(tuple, pairs), key=str) == [
        ("A", jan(1), jan(9), 1), ("C", jan(5), jan(7), None), ("C", jan(5), jan(7), None), ("C", jan(7), jan(7), None)]


def test_a_price_changed_during_a_day_applies_to_all_of_it(spark, prices):
    usage = usage_df(spark, [(jan(day), "JOBS", sku, "GB", "1") for day, sku in ((8, "A"), (9, "A"), (10, "A"), (4, "C"))])
    assert found(pricing.effective_price_match(usage, prices), "record_id", "list_price_usd", "effective_price_usd") == {
        ("r0", 2, Decimal("1.5")), ("r1", 2, Decimal("1.5")), ("r1", 3, 3), ("r2", 3, 3)}


def test_faulty_price_rows(spark):
    back, empty, free, right = ("2025-01-04 00:00:00", "1"), ("2025-01-05 23:00:00", "1"), (None, None), (None, "1")
    rows = [price_row(sku, "2025-01-05 12:00:00", end, price, None) for sku, (end, price) in zip("ABCCD", (back, empty, free, free, right))]
    faults = audits.price_table_validation(spark.createDataFrame(rows, LIST_PRICES))
    assert found(faults, "sku_name", "problem", "occurrences") == {
        ("A", "ends_before_start", 1), ("B", "empty_range", 1), ("C", "null_price", 2), ("C", "repeated_row", 2)}


def test_identical_price_rows_are_one_change(prices):
    log = audits.price_change_log(prices)
    assert sorted(map(tuple, log.select("sku_name", F.to_date("changed_at"), "old_price", "new_price", "change_pct").collect())) == [
        ("A", jan(9), 2, 3, 50.0), ("C", jan(7), 4, None, None)]


@pytest.mark.parametrize(("day", "listed"), [(8, [("A", 2, 1.5), ("C", 4, 4), ("C", None, None), ("C", None, None)]), (6, [("A", 2, 1.5), ("C", 4, 4)]), (4, [("A", 2, 1.5)])])
def test_price_list_of_a_day(prices, day, listed):
    rows = pricing.price_as_of_snapshot(prices, jan(day)).select("sku_name", "list_price_usd", "effective_price_usd").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(sku, *[None if p is None else Decimal(p).quantize(Decimal("1.000000")) for p in own]) for sku, *own in listed], key=str)


def test_usage_at_another_price(spark, prices):
    usage = usage_df(spark, [(jan(2), "JOBS", "A", "DBU", "10"), (jan(6), "JOBS", "C", "DBU", "1")])
    tables = usage, prices, contracts_df(spark), discounts_df(spark, [("JOBS", "0.5")])
    # C has three prices on the 10th, so none to reprice at.
    repriced = reports.repricing_at_current_list(pricing.priced_usage(*tables), audits.current_price_per_sku(prices, jan(10)))
    assert found(repriced, "contract_id", "sku_name", "actual_cost", "repriced_cost", "delta") == {(1, "A", 10, 15, 5)}
    spread = reports.promo_price_spread(pricing.priced_usage_both_prices(*tables))
    assert found(spread, "sku_name", "list_basis_cost", "effective_basis_cost", "spread") == {("A", 10, Decimal("7.5"), Decimal("2.5")), ("C", 2, 2, 0)}


def test_discount_keys(spark):
    half, tenth = Decimal("0.5"), Decimal("0.1")
    usage = usage_df(spark, [(jan(2), group, "A", "DBU", "1") for group in ("JOBS", " sql", "APPS", None)] + [(dt.date(2024, 12, 31), "ML", "A", "DBU", "1")])
    discounts = discounts_df(spark, [("JOBS", half), ("Jobs ", half), ("SQL", half), ("ML", half), ("APPS", half), ("APPS", half)])
    sku_discounts = spark.createDataFrame([(1, "A", tenth), (1, "A", None), (1, "A", half), (1, "a", half)], SKU_DISCOUNT_RATES)
    assert found(audits.duplicate_discount_keys(discounts, sku_discounts), "source", "match_key", "row_count", "distinct_rates", "conflicting") == {
        ("discount_rates", "APPS", 2, 1, False), ("sku_discount_rates", "A", 3, 2, True)}
    assert found(audits.unmatched_discount_keys(usage, contracts_df(spark), discounts), "product_group", "near_match") == {
        ("Jobs ", "JOBS"), ("SQL", " sql"), ("ML", None)}
    assert found(audits.discount_lookup(usage, contracts_df(spark), discounts), "product_group", "matches", "discount_pct") == {
        ("JOBS", 1, half), (" sql", 0, 0), ("APPS", 2, None), (None, 0, 0)}


def test_sku_names_that_nearly_match(spark, prices):
    usage = usage_df(spark, [(jan(2), "JOBS", sku, "DBU", "1") for sku in (" a ", "a", "a", "A", "B")])
    assert found(audits.sku_name_near_misses(usage, prices), "sku_name", "listed_sku", "usage_rows") == {(" a ", "A", 1), ("a", "A", 2)}
