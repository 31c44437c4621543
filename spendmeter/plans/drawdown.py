"""Drawing each account's spend from its contracts in turn.

The contract reports price usage under every contract that covers it, so where contracts of an account overlap, each
shows the full spend. Here a record counts once, and each day's spend goes to one contract after the other: a renewal is
only touched when the contract before it is used up.

Balances carry over from day to day, so an account's days are gone through in order, in one group per account. Spend is
summed per account and day first: a group holds one row per day with usage, however much usage there is.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmeter.functions.columns import CONTRACT_COST_TYPE
from spendmeter.operators.contracts import as_of_column, valid_contracts
from spendmeter.plans.reports import records_counted_once

_COST = pa.decimal128(38, 16)


def _draw(days: pa.Table, contracts: pa.Table) -> pa.Table:
    """The final figures of one account's contracts, from its spend by day."""
    rows = sorted(contracts.to_pylist(), key=lambda c: (c["contract_start"], c["contract_id"]))
    with localcontext(prec=60):  # sums stay exact
        for c in rows:
            c |= {"balance": c["amount"], "overage": Decimal(0), "exhausted_on": None}
            c["untouched"] = not c["amount"]  # nothing to draw from: used up on the first day, unless that brings a credit
        for day, spend in sorted((d["usage_date"], d["spend"]) for d in days.to_pylist() if d["spend"] is not None):
            open_now = [c for c in rows if c["contract_start"] <= day <= c["contract_end"]]
            for c in open_now:
                if c["untouched"] and day > c["contract_start"]:
                    c["exhausted_on"], c["untouched"] = c["contract_start"], False
            if spend < 0:
                open_now[0]["balance"] -= spend
            else:
                for c in open_now:
                    drawn = min(spend, max(c["balance"], Decimal(0)))
                    c["balance"] -= drawn
                    spend -= drawn
                open_now[-1]["overage"] += spend
            for c in open_now:
                c["untouched"] = False
                if not c["balance"] and c["exhausted_on"] is None:
                    c["exhausted_on"] = day
        return pa.table({
            "contract_id": pa.array([c["contract_id"] for c in rows], pa.int64()),
            "account_id": pa.array([c["account_id"] for c in rows], pa.int64()),
            "drawn_usd": pa.array([c["amount"] - c["balance"] for c in rows], _COST),
            "remaining_usd": pa.array([c["balance"] for c in rows], _COST),
            "overage_usd": pa.array([c["overage"] for c in rows], _COST),
            "exhausted_on": pa.array([c["contract_start"] if c["untouched"] else c["exhausted_on"] for c in rows], pa.date32()),
        })


def commitment_drawdown(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """What each contract started by ``as_of`` has left when an account's spend is drawn from one after the other.

    ``priced`` comes from ``pricing.priced_usage_of_accounts``. A day's spend goes to the contracts whose window holds the
    day, the earliest first, each until its balance is 0; what is left over is ``overage_usd`` of the last. A day that
    nets negative is credited to the first. ``exhausted_on`` is the first day that ends with nothing left.
    """
    report_day = as_of_column(as_of)
    records = records_counted_once(priced.where(F.col("usage_date") <= report_day), F.col("usage_date"))
    days = records.groupBy("account_id", "usage_date").agg(F.sum("counted.contract_cost_usd").alias("spend"))
    started = valid_contracts(contracts).where(F.col("contract_start") <= report_day)
    amount = F.col("contract_amount_usd").cast("decimal(38,2)").cast(CONTRACT_COST_TYPE).alias("amount")
    terms = started.select("account_id", "contract_id", "contract_start", "contract_end", amount)
    return days.groupBy("account_id").cogroup(terms.groupBy("account_id")).applyInArrow(
        _draw,
        f"contract_id long, account_id long, drawn_usd {CONTRACT_COST_TYPE}, remaining_usd {CONTRACT_COST_TYPE}, "
        f"overage_usd {CONTRACT_COST_TYPE}, exhausted_on date",
    )
