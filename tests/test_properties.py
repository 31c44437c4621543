"""Properties that hold for any input: made-up usage with NULLs, negative and zero quantities, unlisted SKUs,
overlapping price versions and a contract with no usage."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmeter.operators import contracts as contract_ops, pricing
from spendmeter.plans import curve, reports
from spendmeter.sources.schemas import CONTRACTS, DISCOUNT_RATES, LIST_PRICES, USAGE_RECORDS

START = dt.date(2025, 1, 1)
SKUS = ("A", "B", "C", "a", "Z ")
GROUPS = ("JOBS", "SQL", None, "jobs")

usage_rows = st.lists(
    st.tuples(
        st.integers(0, 400),
        st.sampled_from(SKUS),
        st.sampled_from(GROUPS),
        st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=6, allow_nan=False)),
        st.sampled_from((1, 2)),
        st.sampled_from(("DBU", "DBU", "GB")),
    ),
    min_size=0,
    max_size=40,
)


def build(spark, rows, discounted=True):
    usage = []
    for i, (offset, sku, group, qty, account, unit) in enumerate(rows):
        day = START + dt.timedelta(days=offset - 20)
        t0 = dt.datetime(day.year, day.month, day.day, 3)
        usage.append((f"r{i}", account, 1, sku, "AURORA", t0, t0, day, ["team=x"], unit, qty, None, None,
                      "ORIGINAL", day, group))
    prices = [
        ("A", "AURORA", "USD", "DBU", dt.datetime(2024, 1, 1), dt.datetime(2025, 3, 1, 12), (Decimal("0.5"), (None,), (Decimal("0.4"),))),
        ("A", "AURORA", "USD", "DBU", dt.datetime(2025, 3, 1, 12), None, (Decimal("0.6"), (None,), (Decimal("0.6"),))),
        ("B", "AURORA", "USD", "DBU", dt.datetime(2024, 1, 1), None, (Decimal("1.25"), (None,), (None,))),
        ("B", "AURORA", "USD", "DBU", dt.datetime(2025, 2, 1), dt.datetime(2025, 4, 1), (Decimal("1.5"), (None,), (Decimal("1"),))),
        ("C", "AURORA", "USD", "DBU", dt.datetime(2024, 1, 1), None, (None, (None,), (None,))),
    ]
    contracts = [
        (1, 1, START, 1, 300.0, 250.0, "USD", dt.datetime(2024, 12, 1), None),
        (2, 2, START + dt.timedelta(days=100), 2, 5000.0, None, "USD", dt.datetime(2024, 12, 1), None),
        (3, 3, START, 1, 100.0, 100.0, "USD", dt.datetime(2024, 12, 1), None),
    ]
    rates = [(1, "JOBS", Decimal("0.3")), (2, "SQL", Decimal("0.25")), (2, "SQL", Decimal("0.1"))] if discounted else []
    return (
        spark.createDataFrame(usage, USAGE_RECORDS),
        spark.createDataFrame(prices, LIST_PRICES),
        spark.createDataFrame(contracts, CONTRACTS),
        spark.createDataFrame(rates, DISCOUNT_RATES),
    )


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=usage_rows)
def test_totals_agree_across_reports(spark, rows):
    usage, prices, contracts, rates = build(spark, rows)
    priced = pricing.priced_usage(usage, prices, contracts, rates)
    per_contract = {r[0]: r[1] for r in priced.groupBy("contract_id").agg(F.sum("contract_cost_usd")).collect()}
    kpis = {r.contract_id: r.spent_to_date_usd for r in reports.contract_kpis(priced, contracts).collect()}
    assert set(kpis) == {1, 2, 3}
    for cid, spent in kpis.items():
        assert spent == per_contract.get(cid)
    daily = {}
    for r in reports.daily_spend(priced).collect():
        if r.daily_spend is not None:
            daily[r.contract_id] = daily.get(r.contract_id, 0) + r.daily_spend
    for cid, total in daily.items():
        assert total == per_contract[cid]
    late = dt.date(2030, 1, 1)
    last = {}
    for r in curve.burn_pace(priced, contracts, late).collect():
        if r.contract_id not in last or r.usage_date > last[r.contract_id][0]:
            last[r.contract_id] = (r.usage_date, r.cumulative_spend)
    for cid, (_, cum) in last.items():
        assert cum == (per_contract.get(cid) or 0)


@SETTINGS
@given(rows=usage_rows)
def test_partitioning_does_not_change_results(spark, rows):
    usage, prices, contracts, rates = build(spark, rows)
    one = pricing.priced_usage(usage.coalesce(1), prices, contracts, rates)
    many = pricing.priced_usage(usage.repartition(5), prices, contracts, rates)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(one.collect(), key=key) == sorted(many.collect(), key=key)


@SETTINGS
@given(rows=usage_rows)
def test_no_discount_means_list_price(spark, rows):
    usage, prices, contracts, rates = build(spark, rows, discounted=False)
    priced = pricing.priced_usage(usage, prices, contracts, rates)
    assert priced.where(~F.col("contract_cost_usd").eqNullSafe(F.col("list_cost_usd"))).count() == 0


@SETTINGS
@given(rows=usage_rows, as_of_offset=st.integers(-30, 800))
def test_curve_is_dense_and_groups_add_up(spark, rows, as_of_offset):
    usage, prices, contracts, rates = build(spark, rows)
    as_of = START + dt.timedelta(days=as_of_offset)
    priced = pricing.priced_usage(usage, prices, contracts, rates)
    cal = contract_ops.contract_calendar(contracts, as_of)
    days = cal.count()
    assert curve.burn_curve(priced, contracts, as_of).count() == 3 * days
    idle = curve.idle_days(priced, contracts, as_of).count()
    used = cal.join(priced.select("contract_id", "usage_date").distinct(), ["contract_id", "usage_date"]).count()
    assert idle + used == days
    pace = {(r.contract_id, r.usage_date): r.cumulative_spend for r in curve.burn_pace(priced, contracts, as_of).collect()}
    stacked = {}
    for r in curve.cumulative_spend_by_group(priced, contracts, as_of).collect():
        stacked[(r.contract_id, r.usage_date)] = stacked.get((r.contract_id, r.usage_date), 0) + r.cumulative_spend
    for k, v in pace.items():
        assert stacked.get(k, 0) == v
