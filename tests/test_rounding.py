"""Means and quotients are rounded once, from many more places than they are shown with."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendmeter.plans import reports

PRICED = ("contract_id long, usage_date date, product_group string, sku_name string, dbus decimal(18,6), list_price_usd decimal(12,6), "
          "discount_pct decimal(5,4), list_cost_usd decimal(31,12), contract_cost_usd decimal(38,16)")


def priced(spark, rows):
    day = dt.date(2025, 1, 1)
    full = [(1, day, "JOBS", "A", Decimal(q), Decimal(1), Decimal(d), Decimal(1), Decimal(c)) for q, d, c in rows]
    return spark.createDataFrame(full, PRICED)


def test_a_mean_just_below_a_half_rounds_down(spark):
    # 249,999 rates of 12.35 % and one of 12.34 % have a mean of 12.34999996 %.
    from pyspark.sql import functions as F

    one = priced(spark, [("1", "0.1234", "1")])
    many = spark.range(249_999).join(one.withColumn("discount_pct", F.lit("0.1235").cast("decimal(5,4)"))).drop("id")
    table = many.union(one)
    assert reports.product_spend(table).first().avg_discount_pct == 12.3
    assert reports.sku_detail(table).first().discount_pct == 12.3


def test_a_price_just_below_a_half_rounds_down(spark):
    table = priced(spark, [("1", "0", "0.00000149999")])
    assert reports.cross_contract_sku_price_paid(table).first().avg_paid_per_unit == Decimal("0.000001")


def test_percentages_on_a_half_round_away_from_zero(spark):
    from pyspark.sql import functions as F

    from spendmeter.functions.columns import ratio_pct

    rows = [("918.3670665", 8885.99, 10.34), ("-918.3670665", 8885.99, -10.34), ("918.3670664999999999", 8885.99, 10.33), ("0.145", 100.0, 0.15),
            ("0.000001", 3e9, 0.0), ("5", 0.0, None), ("5", None, None), (None, 5.0, None), ("12345678901234567890", 1.0, 1.2345678901234567e21)]
    table = spark.createDataFrame([(n and Decimal(n), d, e) for n, d, e in rows], "n decimal(38,16), d double, expected double")
    for r in table.select("expected", ratio_pct("n", "d").alias("got")).collect():
        assert r.got == r.expected
    half = table.limit(1).select(F.lit(1).alias("contract_id"), F.lit("JOBS").alias("product_group"), F.lit("0").cast("decimal(5,4)").alias("discount_pct"),
                                 F.lit("1000").cast("decimal(31,12)").alias("list_cost_usd"), F.lit("998.55").cast("decimal(38,16)").alias("contract_cost_usd"))
    assert reports.effective_discount_rate(half).first().effective_discount_pct == 0.15
