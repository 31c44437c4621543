"""Column expressions shared by every job.

All helpers return ``Column`` objects built from built-in Spark SQL functions, so they stay inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
DAYS_PER_CONTRACT_YEAR = 365

# Decimal widths of the money columns. A DECIMAL(18,6) quantity times a DECIMAL(12,6) price is exact in
# DECIMAL(31,12); multiplying by (1 - discount), typed DECIMAL(6,4), gives an exact DECIMAL(38,16).
DISCOUNT_TYPE = "decimal(5,4)"
LIST_COST_TYPE = "decimal(31,12)"
CONTRACT_COST_TYPE = "decimal(38,16)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp instant in UTC, whatever the session time zone.

    ``CAST(ts AS DATE)`` follows ``spark.sql.session.timeZone`` and can move a price change by a day; counting whole
    days since the epoch does not.
    """
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def contract_end(start: str | Column, years: str | Column) -> Column:
    """Last day of a contract: a contract year is 365 days and the end date itself is included."""
    return F.date_add(_col(start), (_col(years) * F.lit(DAYS_PER_CONTRACT_YEAR)).cast("int"))


def month_start(day: str | Column) -> Column:
    """First day of the month as a DATE, so no session time zone can shift it."""
    return F.trunc(_col(day), "month")


def money_round(value: str | Column, scale: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero and give it a fixed ``decimal(precision, scale)`` type."""
    return F.round(_col(value), scale).cast(f"decimal({precision},{scale})")


def ratio_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 x numerator / denominator`` as a double with 2 places, rounded half away from zero; NULL when the denominator is
    0 or NULL.

    Both sides are decimals (a double counts as the decimal it is written as). The remainder of their division is exact and
    tells whether to round up, so a ratio that lies exactly on a half is never moved off it first. Beyond 10^16 the
    ratio is rounded as a double.
    """
    n, d = _col(numerator), _col(denominator)
    times = F.abs(n).try_cast("decimal(32,16)") * F.lit(10_000).cast("decimal(5,0)")
    by = F.abs(d).try_cast("decimal(37,16)")
    by = F.when(by != 0, by)
    rest = (times % by).cast("decimal(37,16)")
    whole = F.round((times.cast("double") - rest.cast("double")) / by.cast("double"))
    exact = F.signum(n.cast("double")) * F.signum(d.cast("double")) * (whole + (rest >= by - rest).cast("int")) / F.lit(100.0)
    rough = F.round(F.try_divide(F.lit(100.0) * n.cast("double"), d.cast("double")), 2)
    return F.coalesce(exact, rough) + F.lit(0.0)  # no negative zero


def one_minus(fraction: str | Column) -> Column:
    """``1 - fraction`` for a DECIMAL(5,4) fraction, typed DECIMAL(6,4) so a following product keeps 16 places."""
    return F.lit(1).cast("decimal(1,0)") - _col(fraction)


def zero_discount() -> Column:
    return F.lit(0).cast(DISCOUNT_TYPE)
