"""Pricing against one contract given as literal terms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendmeter.operators import pricing
from spendmeter.plans import reports
from spendmeter.sources.tables import load_billing_tables
from spendmeter.sources.terms import Contract, burn_one_contract, discount_table


def test_terms_are_checked():
    with pytest.raises(ValueError):
        Contract(dt.date(2025, 1, 1), 0, 100.0)
    with pytest.raises(ValueError):
        Contract(dt.date(2025, 1, 1), 1, -1.0)
    assert Contract(dt.date(2024, 1, 1), 5, 0.0).end == dt.date(2028, 12, 30)


def test_one_contract_over_all_usage(spark, sf0001):
    t = load_billing_tables(spark, sf0001)
    terms = Contract(dt.date(2023, 1, 1), 2, 50000.0, 20000.0)
    contracts = terms.to_frame(spark)
    rates = discount_table(spark, {"JOBS": 0.30, "SQL": "0.35"})
    usage = burn_one_contract(t.usage, terms)
    priced = pricing.priced_usage(usage, t.prices, contracts, rates)
    window = t.usage.where(F.col("usage_date").between(terms.start, terms.end) & (F.col("usage_unit") == "DBU"))
    assert priced.select("record_id").distinct().count() <= window.count()
    assert set(r.discount_pct for r in priced.select("discount_pct").distinct().collect()) <= {
        Decimal("0"), Decimal("0.3"), Decimal("0.35")
    }
    k = reports.contract_kpis(priced, contracts).first()
    assert k.contract_end == terms.end
    assert k.spent_to_date_usd == priced.agg(F.sum("contract_cost_usd")).first()[0]
