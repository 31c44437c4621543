"""The usage stream over files that land out of order and deliver records again."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from spendmeter.operators import pricing
from spendmeter.sources.schemas import DISCOUNT_RATES, LIST_PRICES
from spendmeter.sources.tables import load_billing_tables
from spendmeter.streaming.usage_stream import UsageStream
from test_golden import contracts_df, price_row, usage_df


def test_late_and_repeated_files_lose_and_double_nothing(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    days = [r[0] for r in t.usage.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]
    old, new = t.usage.where(F.col("ingestion_date") <= days[len(days) // 2]), t.usage.where(F.col("ingestion_date") > days[len(days) // 2])
    again = new.withColumn("ingestion_date", F.date_add("ingestion_date", 60))
    landing = os.path.join(out_dir, "landing")
    for part in (new, again, old):  # the oldest usage lands last
        part.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)  # files are read in order of their times
    stream = UsageStream(spark, landing, t.prices, t.contracts, t.discounts, os.path.join(out_dir, "state"), max_files_per_trigger=1)
    stream.run()
    once = pricing.priced_usage(t.usage.dropDuplicates(["record_id"]), t.prices, t.contracts, t.discounts)
    columns = ["contract_id", "record_id", "contract_cost_usd"]
    got, expected = stream.ledger().select(columns), once.select(columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_a_landing_day_is_judged_when_it_is_complete(spark, out_dir):
    """A day lands in two files, the second with a retraction, so that only the next day takes the contract over its amount."""
    prices = spark.createDataFrame([price_row("A", "2020-01-01 00:00:00", None, "1", "1")], LIST_PRICES)
    rates = spark.createDataFrame([], DISCOUNT_RATES)
    landing = os.path.join(out_dir, "landing")
    used = dt.date(2025, 1, 1)
    files = [(2, "60"), (3, "50"), (3, "-20"), (4, "15")]  # landing day and cost of one record each; the amount is 100

    def stream():
        s = UsageStream(spark, landing, prices, contracts_df(spark, amount=100.0), rates, os.path.join(out_dir, "state"), max_files_per_trigger=1)
        s.run()
        return [(r.contract_id, r.alerted_on) for r in s.budget_alerts().collect()]

    for i, (day, cost) in enumerate(files):
        rows = usage_df(spark, [(used, "JOBS", "A", "DBU", cost)])
        rows = rows.withColumn("record_id", F.lit(f"r{i}")).withColumn("ingestion_date", F.lit(dt.date(2025, 1, day)))
        rows.coalesce(1).write.mode("append").parquet(landing)
        if i == 2:
            assert stream() == []
        time.sleep(1.1)  # files are read in order of their times
    assert stream() == [(1, dt.date(2025, 1, 4))]
    assert stream() == [(1, dt.date(2025, 1, 4))]
