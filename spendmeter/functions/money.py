"""Exact decimal arithmetic on money sums.

Spark widens decimal results and, past 38 digits, trims fractional digits. Two DECIMAL(38,16) sums subtracted would
come back as DECIMAL(38,15); narrowing both to 37 digits first keeps all 16 places (sums of real spend stay far below
10^21).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmeter.functions.columns import CONTRACT_COST_TYPE

NARROW_COST = "decimal(37,16)"


def exact_diff(a: Column, b: Column) -> Column:
    """``a - b`` as an exact DECIMAL(38,16); NULL when either side is NULL."""
    return (a.cast(NARROW_COST) - b.cast(NARROW_COST)).cast(CONTRACT_COST_TYPE)


def half_of_sum(a: Column, b: Column) -> Column:
    """``(a + b) / 2`` of two DECIMAL(38,16) values, rounded half up at 16 places."""
    total = a.cast(NARROW_COST) + b.cast(NARROW_COST)
    return (total / F.lit(2).cast("decimal(1,0)")).cast(CONTRACT_COST_TYPE)


def exact_mean(column: str) -> Column:
    """The mean of a decimal column with some twenty places, so that it can be rounded once; ``avg`` keeps four more
    places than the column has and rounds there."""
    return F.try_divide(F.sum(column), F.count(column))
