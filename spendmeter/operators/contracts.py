"""Contract terms: validation, windows, the elapsed-day calendar and the straight-line plan.

A contract year is 365 days and both the first and the last day belong to the window, so a contract of ``n`` years
covers ``365 n + 1`` days. A contract is valid when it runs at least one year and commits a non-negative amount.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmeter.functions.columns import DAYS_PER_CONTRACT_YEAR, contract_end

REASON_YEARS = "years_below_one"
REASON_AMOUNT = "negative_amount"


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The report date: a given date, or today's date in the session time zone."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def is_valid_contract() -> Column:
    """Years >= 1 and a non-negative, non-NaN amount. A NULL in either gives false."""
    amount = F.col("contract_amount_usd")
    return F.coalesce((F.col("contract_years") >= 1) & (amount >= 0) & ~F.isnan(amount), F.lit(False))


def contract_validation(contracts: DataFrame) -> DataFrame:
    """One row per contract with ``is_valid``, the first broken rule as ``reason`` and ``contract_end`` if valid."""
    valid = is_valid_contract()
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.coalesce(F.col("contract_years") < 1, F.lit(True)), F.lit(REASON_YEARS))
        .otherwise(F.lit(REASON_AMOUNT))
    )
    return contracts.select(
        "contract_id",
        valid.alias("is_valid"),
        reason.alias("reason"),
        F.when(valid, contract_end("contract_start", "contract_years")).alias("contract_end"),
    )


def valid_contracts(contracts: DataFrame) -> DataFrame:
    """Valid contracts with their ``contract_end`` added; invalid ones are left out of every report."""
    return contracts.where(is_valid_contract()).withColumn(
        "contract_end", contract_end("contract_start", "contract_years")
    )


def contract_windows(contracts: DataFrame) -> DataFrame:
    """End date and number of days in the window of each valid contract."""
    return valid_contracts(contracts).select(
        "contract_id",
        "account_id",
        "contract_start",
        "contract_end",
        (F.col("contract_years") * F.lit(DAYS_PER_CONTRACT_YEAR) + F.lit(1)).cast("int").alias("window_days"),
    )


def elapsed_window(contracts: DataFrame, as_of: dt.date | str | Column | None) -> DataFrame:
    """Valid contracts that have started by ``as_of``, with ``last_day`` = the earlier of end and ``as_of``."""
    report_day = as_of_column(as_of)
    return (
        valid_contracts(contracts)
        .where(F.col("contract_start") <= report_day)
        .withColumn("last_day", F.least(F.col("contract_end"), report_day))
    )


def contract_calendar(contracts: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Every day from each contract's start to the earlier of its end and ``as_of``, with ``day_index`` from 0.

    The calendar is generated per contract by exploding the day offsets ``0 .. last - start`` (at most
    ``365 x years + 1`` rows each), so it needs no shuffle, a contract that has not started yet simply has no rows,
    and whole days are added as dates, so no session time zone or daylight-saving change can skip or repeat a day.
    """
    elapsed = elapsed_window(contracts, as_of)
    offsets = F.sequence(F.lit(0), F.datediff("last_day", "contract_start"))
    return elapsed.select(
        "contract_id",
        "account_id",
        "contract_start",
        "contract_end",
        "contract_years",
        "contract_amount_usd",
        "expected_annual_dbu_usd",
        F.explode(offsets).alias("day_index"),
    ).withColumn("usage_date", F.date_add("contract_start", F.col("day_index"))).select(
        "contract_id",
        "account_id",
        "contract_start",
        "contract_end",
        "contract_years",
        "contract_amount_usd",
        "expected_annual_dbu_usd",
        F.col("day_index").cast("int").alias("day_index"),
        "usage_date",
    )


def planned_spend(amount: Column, day_index: Column, years: Column) -> Column:
    """Straight-line plan: amount x elapsed days / (365 x years), multiplied before dividing."""
    return amount * day_index.cast("double") / (years * F.lit(DAYS_PER_CONTRACT_YEAR)).cast("double")


def expected_burn_plan(contracts: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Planned spend and the budget ceiling for every elapsed contract day."""
    cal = contract_calendar(contracts, as_of)
    return cal.select(
        "contract_id",
        "usage_date",
        planned_spend(F.col("contract_amount_usd"), F.col("day_index"), F.col("contract_years")).alias(
            "expected_spend"
        ),
        F.col("contract_amount_usd").alias("contract_budget"),
    )


def contract_renewal_overlaps(contracts: DataFrame) -> DataFrame:
    """Pairs of one account's valid contracts whose windows share at least one day.

    A self-join on ``account_id`` with an interval-overlap condition; every account holds only a handful of
    contracts, so the pairs per key stay small.
    """
    w = valid_contracts(contracts).select("contract_id", "account_id", "contract_start", "contract_end")
    a = w.alias("a")
    b = w.alias("b")
    first_is_a = (F.col("a.contract_start") < F.col("b.contract_start")) | (
        (F.col("a.contract_start") == F.col("b.contract_start")) & (F.col("a.contract_id") < F.col("b.contract_id"))
    )
    joined = a.join(
        b,
        (F.col("a.account_id") == F.col("b.account_id"))
        & (F.col("a.contract_id") != F.col("b.contract_id"))
        & (F.col("a.contract_start") <= F.col("b.contract_end"))
        & (F.col("b.contract_start") <= F.col("a.contract_end")),
        "inner",
    ).where(first_is_a)
    overlap = F.datediff(
        F.least(F.col("a.contract_end"), F.col("b.contract_end")),
        F.greatest(F.col("a.contract_start"), F.col("b.contract_start")),
    ) + F.lit(1)
    return joined.select(
        F.col("a.account_id").alias("account_id"),
        F.col("a.contract_id").alias("first_contract_id"),
        F.col("b.contract_id").alias("second_contract_id"),
        overlap.cast("int").alias("overlap_days"),
    )
