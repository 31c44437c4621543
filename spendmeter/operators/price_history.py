"""A price list in which every SKU has at most one price per day.

Published price versions can overlap, and every version in force prices a usage row. The repaired list has the price that
counts on each day: that of the version that started last.

The days on which any version of a SKU starts or ends cut its history into pieces within which nothing changes. Each piece
gets one price, and neighbouring pieces with equal prices are put together. The price list is small and does not grow with
usage; all steps are joins and windows by SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmeter.functions.columns import utc_date
from spendmeter.operators.pricing import in_force_on

_VERSION = ("sku_name", "price_start_time", "price_end_time", "list_price_usd", "effective_price_usd")


def _versions(prices: DataFrame) -> DataFrame:
    return prices.select(
        "sku_name",
        "price_start_time",
        "price_end_time",
        F.col("pricing.default").alias("list_price_usd"),
        F.col("pricing.effective_list.default").alias("effective_price_usd"),
        utc_date("price_start_time").alias("first_day"),
        utc_date("price_end_time").alias("end_day"),
    )


def deciding_versions(prices: DataFrame) -> DataFrame:
    """Per SKU and piece of its history (``valid_from`` up to but without ``valid_to``), the versions that set its price.

    The latest ``price_start_time`` decides, then the lowest published and the lowest effective price, NULLs last. Versions
    that are alike in all of these all decide.
    """
    versions = _versions(prices).distinct()
    edges = versions.where(F.col("end_day").isNull() | (F.col("first_day") < F.col("end_day")))
    edges = edges.select("sku_name", F.explode(F.array("first_day", "end_day")).alias("valid_from")).where("valid_from is not null").distinct()
    following = F.lead("valid_from").over(Window.partitionBy("sku_name").orderBy("valid_from"))
    pieces = edges.withColumn("valid_to", following)
    matched = pieces.join(versions, "sku_name").where(in_force_on(F.col("valid_from"), F.col("first_day"), F.col("end_day")))
    order = Window.partitionBy("sku_name", "valid_from").orderBy(
        F.desc("price_start_time"), F.asc_nulls_last("list_price_usd"), F.asc_nulls_last("effective_price_usd"))
    return matched.withColumn("rank", F.rank().over(order)).where("rank = 1").select("valid_from", "valid_to", *_VERSION)


def price_history(deciding: DataFrame) -> DataFrame:
    """One row per SKU and longest run of days with the same prices; ``valid_to`` is NULL where it never ends."""
    pieces = deciding.select("sku_name", "valid_from", "valid_to", "list_price_usd", "effective_price_usd").distinct()
    days = Window.partitionBy("sku_name").orderBy("valid_from")
    goes_on = F.lag("valid_to").over(days) == F.col("valid_from")
    for price in ("list_price_usd", "effective_price_usd"):
        goes_on = goes_on & F.lag(price).over(days).eqNullSafe(F.col(price))
    runs = pieces.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(days))
    return runs.groupBy("sku_name", "run", "list_price_usd", "effective_price_usd").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")
    ).select("sku_name", "valid_from", "valid_to", "list_price_usd", "effective_price_usd")


def unused_prices(prices: DataFrame, deciding: DataFrame) -> DataFrame:
    """The rows of the price list that set the price on no day."""
    used = deciding.select(*[F.col(c).alias(f"used_{c}") for c in _VERSION]).distinct()
    rows = _versions(prices).select(*_VERSION)
    same = rows["sku_name"] == used["used_sku_name"]
    for column in _VERSION[1:]:
        same = same & rows[column].eqNullSafe(used[f"used_{column}"])
    return rows.join(used, same, "left_anti")
