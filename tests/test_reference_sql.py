"""Each report against an independent DuckDB statement of the same result, over the shared tables and over the
small table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from registry import report
from spendmeter.plans.reference_sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    assert_same_rows(report(name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    assert_same_rows(report(name)(spark, odd), odd, reference_sql(name))
