"""Estimated counts, quantiles and heavy hitters over priced usage.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``), which keep an exact list of hashed
values while a group is small and switch to a HyperLogLog array as it grows, so small daily counts come out exact and
large ones within about 1%. Quantiles use the Greenwald-Khanna sketch (``percentile_approx``). All are mergeable
aggregate buffers: a hot contract or SKU is sketched map-side and only small buffers cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmeter.functions.columns import month_start
from spendmeter.plans.reports import normalized_principal

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error of about 0.8%.
HLL_LG_K = 14
# Rank error of percentile_approx is about n / accuracy.
QUANTILE_ACCURACY = 10_000
# At about 100 bytes a row, so many thresholds take 50 MB.
BROADCAST_SKUS = 500_000


def approx_distinct_workspaces(priced: DataFrame) -> DataFrame:
    """Estimated distinct workspaces burning each contract per month."""
    return priced.groupBy("contract_id", month_start("usage_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("workspace_id", HLL_LG_K)).cast("double").alias("workspaces_estimate")
    )


def approx_daily_active_principals(priced: DataFrame) -> DataFrame:
    """Estimated distinct principals (trimmed, lower-cased) running billed work per contract and day."""
    return priced.groupBy("contract_id", "usage_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(normalized_principal(), HLL_LG_K)), F.lit(0))
        .cast("double")
        .alias("principals_estimate")
    )


def approx_row_cost_quantiles(priced: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row contract cost per contract and product group."""
    rows = priced.where(F.col("contract_cost_usd").isNotNull()).withColumn(
        "cost", F.col("contract_cost_usd").cast("double")
    )
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = rows.groupBy("contract_id", "product_group").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "contract_id",
        "product_group",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def sku_quantity_outliers(usage: DataFrame, quantile: float = 0.999) -> DataFrame:
    """Usage rows whose quantity exceeds an approximate 99.9th percentile of their SKU's quantities.

    The thresholds, one row per SKU, are computed first and counted. Up to ``BROADCAST_SKUS`` of them are broadcast, so
    usage is not shuffled and a SKU with a large share of it stays spread out; more are left to the planner.
    """
    rows = usage.where(F.col("usage_quantity").isNotNull())
    thresholds = rows.groupBy("sku_name").agg(
        F.percentile_approx("usage_quantity", quantile, QUANTILE_ACCURACY).cast("decimal(18,6)").alias("threshold")
    )
    t = thresholds.withColumnRenamed("sku_name", "t_sku").checkpoint()
    if t.count() <= BROADCAST_SKUS:
        t = F.broadcast(t)
    joined = rows.join(t, rows["sku_name"] == t["t_sku"], "inner")
    return joined.where(F.col("usage_quantity") > F.col("threshold")).select(
        "record_id", "sku_name", "usage_quantity", "threshold"
    )


def top_jobs(priced: DataFrame, share: float = 0.05) -> DataFrame:
    """Jobs carrying at least ``share`` of their contract's job spend.

    Job spend is summed exactly (a two-phase aggregate per contract and job), so every job at or above the share
    is found and none below it is reported.
    """
    rows = priced.where(F.col("usage_metadata.job_id").isNotNull())
    per_job = rows.groupBy("contract_id", F.col("usage_metadata.job_id").alias("job_id")).agg(
        F.sum("contract_cost_usd").alias("job_spend")
    )
    totals = per_job.groupBy(F.col("contract_id").alias("t_contract")).agg(F.sum("job_spend").alias("total"))
    joined = per_job.join(totals, per_job["contract_id"] == totals["t_contract"], "inner").where(F.col("total") > 0)
    # A relative slack of 1e-9 keeps a job sitting exactly on the share from being lost to double rounding.
    share_cut = F.col("total").cast("double") * F.lit(share * (1 - 1e-9))
    return joined.where(F.col("job_spend").cast("double") >= share_cut).select(
        "contract_id", "job_id", F.col("job_spend").cast("double").alias("contract_cost_usd")
    )
