"""Monthly spend charged to cost centres, worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendmeter.plans import reports, runs

JAN, FEB = dt.date(2025, 1, 31), dt.date(2025, 2, 1)


def statement(spark, rows, **options):
    priced = spark.createDataFrame(
        [(1, day, workspace, tags, None if cost is None else Decimal(cost)) for day, workspace, tags, cost in rows],
        "contract_id long, usage_date date, workspace_id long, custom_tags array<string>, contract_cost_usd decimal(38,16)")
    found = reports.chargeback_statement(priced, **options).collect()
    assert all(abs(float(r.direct_usd) + r.shared_usd - r.total_usd) < 1e-9 for r in found)
    return {(r.month.month, r.cost_center): (float(r.direct_usd), round(r.shared_usd, 9)) for r in found}


def test_untagged_spend_is_shared_within_its_workspace_and_month(spark):
    rows = [
        (JAN, 7, ["env=x", "Cost_Center = red"], "30"),
        (JAN, 7, ["cost_center=blue", "cost_center=red"], "10"),
        (JAN, 7, ["cost_center=green"], "-5"),  # a credit bears no share
        (JAN, 7, ["cost_center=", None, "cost_center"], "6"),  # empty values name no cost centre
        (JAN, 7, None, "2"),
        (JAN, 8, ["cost_center=red"], "1"),
        (JAN, 9, [], "4"),  # no cost centre in this workspace
        (FEB, 7, [], "3"),
        (FEB, 7, [], "-3"),
        (FEB, 8, ["cost_center=red"], None),  # without a cost
    ]
    assert statement(spark, rows) == {
        (1, "red"): (31, 6), (1, "blue"): (10, 2), (1, "green"): (-5, 0), (1, None): (0, 4), (2, None): (0, 0)}


def test_a_value_may_come_after_an_empty_one_and_hold_signs(spark):
    assert statement(spark, [(JAN, 7, ["team=", "TEAM= a=b "], "1"), (JAN, 7, ["cost_center=x"], "2")], tag_key=" Team") == {(1, "a=b"): (1, 2)}


def test_the_statement_adds_up_to_the_contracts_spend(spark, sf001):
    spent = {r.contract_id: float(r.spent_to_date_usd or 0) for r in runs.contract_kpis(spark, sf001).collect()}
    charged = {r[0]: r[1] for r in runs.chargeback_statement(spark, sf001).groupBy("contract_id").sum("total_usd").collect()}
    assert charged and all(abs(spent[i] - total) <= 0.01 + 1e-9 * abs(total) for i, total in charged.items())
    assert all(abs(total) < 0.01 for i, total in spent.items() if i not in charged)
