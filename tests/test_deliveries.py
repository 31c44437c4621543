"""Records delivered more than once: whether the copies agree, and that accounts pay for each record once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendmeter.operators import audits, pricing
from spendmeter.plans import reports
from spendmeter.sources.schemas import LIST_PRICES
from test_golden import PRICES, contracts_df, discounts_df, usage_df


def test_copies_a_microsecond_apart_differ(spark):
    usage = usage_df(spark)
    later = usage.withColumn("usage_end_time", F.expr("timestampadd(MICROSECOND, 1, usage_end_time)"))
    assert not any(r.identical for r in audits.repeated_delivery_report(usage.union(later)).collect())
    assert all(r.identical for r in audits.repeated_delivery_report(usage.union(usage)).collect())


def test_overlapping_contracts_count_a_record_once(spark):
    # A second contract of the same account starts on 2025-01-04, without discounts: usage of that day costs
    # 200 x 0.65 + 15 x 2 = 160 under the first and 200 + 30 = 230 under the second.
    second = contracts_df(spark, start=dt.date(2025, 1, 4)).withColumn("contract_id", F.lit(2).cast("long"))
    usage = usage_df(spark).where("usage_date = '2025-01-04'")
    prices = spark.createDataFrame(PRICES, LIST_PRICES)
    priced = pricing.priced_usage_of_accounts(usage, prices, contracts_df(spark).union(second), discounts_df(spark))
    row = reports.account_spend_rollup(priced).first()
    assert (row.account_id, row.month, row.records) == (10, dt.date(2025, 1, 1), 3)
    assert (row.dbus, row.contract_cost_usd, row.reported_usd, row.difference_usd) == (215, 160, 390, 230)
