"""Pricing: from raw usage rows to one priced row per usage row, contract, price version and discount row.

The plan is three joins on the one large input, the usage table:

1. usage x valid contracts on ``account_id`` with the window as a range condition (contracts of an account may
   overlap, so a row can belong to several contracts);
2. x price versions on exact ``sku_name`` with the UTC-date validity test as a residual condition (an interval join,
   not an as-of join: every version in force matches);
3. left x discount rows on ``(contract_id, product_group)``.

All three keep an equality as a top-level conjunct, so Spark plans hash joins, never nested loops. The dimension
sides are small (prices do not grow; contracts and rates grow ~1,500x slower than usage), so the planner broadcasts
them while their size estimate is under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it falls back to a
sort-merge join and AQE splits skewed partitions (a hot account or SKU). Costs are exact decimals throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmeter.functions.columns import (
    CONTRACT_COST_TYPE,
    DISCOUNT_TYPE,
    LIST_COST_TYPE,
    one_minus,
    utc_date,
    zero_discount,
)
from spendmeter.operators.contracts import as_of_column, valid_contracts

PRICED_COLUMNS = (
    "contract_id",
    "record_id",
    "usage_date",
    "product_group",
    "sku_name",
    "dbus",
    "list_price_usd",
    "discount_pct",
    "list_cost_usd",
    "contract_cost_usd",
)

# What pricing reads of a usage row, and when the row landed.
USAGE_COLUMNS = (
    "record_id",
    "account_id",
    "usage_date",
    "sku_name",
    "billing_origin_product",
    "usage_unit",
    "usage_quantity",
    "ingestion_date",
)

DEFAULT_UNIT = "DBU"
PUBLISHED_PRICE = "default"
EFFECTIVE_PRICE = "effective_list.default"


def in_force_on(day, start_date, end_date):
    """A price version with UTC validity dates [start, end) is in force on ``day``; an open end never expires."""
    return (start_date <= day) & (end_date.isNull() | (day < end_date))


def price_versions(prices: DataFrame, price_field: str = PUBLISHED_PRICE) -> DataFrame:
    """Price rows reduced to the join key, their UTC validity dates and the chosen price field."""
    return prices.select(
        F.col("sku_name").alias("price_sku"),
        "price_start_time",
        utc_date("price_start_time").alias("price_start_date"),
        utc_date("price_end_time").alias("price_end_date"),
        F.col(f"pricing.{price_field}").alias("list_price_usd"),
    )


def deduplicate_records(usage: DataFrame) -> DataFrame:
    """Keep one row per ``record_id``. Copies of a record are identical, so which copy survives does not matter.

    A hash shuffle on ``record_id`` (uniformly distributed ids), with map-side partial deduplication.
    """
    return usage.dropDuplicates(["record_id"])


def within_contract_span(usage: DataFrame, valid: DataFrame) -> DataFrame:
    """Usage between the earliest start and the latest end of the ``valid`` contracts."""
    span = valid.select(F.struct(F.min("contract_start").alias("first"), F.max("contract_end").alias("last"))).scalar()
    return usage.where(F.col("usage_date").between(span["first"], span["last"]))


def in_window_usage(
    usage: DataFrame,
    contracts: DataFrame,
    unit: str | None = DEFAULT_UNIT,
    keep: Sequence[str] = (),
    prune_to_contract_span: bool = True,
) -> DataFrame:
    """Usage rows in ``unit`` (exact text) that fall inside a valid contract window of their account.

    One row per usage row and covering contract. ``unit=None`` keeps every unit. ``keep`` names extra usage
    columns to carry along. With ``prune_to_contract_span`` the usage is first bounded by the earliest contract
    start and the latest contract end (rows outside can match nothing); the bounds are two scalar subqueries, so on
    a usage table partitioned by ``usage_date`` the scan skips those days' folders at run time.
    """
    valid = valid_contracts(contracts)
    u = within_contract_span(usage, valid) if prune_to_contract_span else usage
    if unit is not None:
        u = u.where(F.col("usage_unit") == F.lit(unit))
    c = valid.select(
        "contract_id",
        F.col("account_id").alias("contract_account_id"),
        "contract_start",
        "contract_end",
    )
    joined = u.join(
        c,
        (u["account_id"] == c["contract_account_id"])
        & (u["usage_date"] >= c["contract_start"])
        & (u["usage_date"] <= c["contract_end"]),
        "inner",
    )
    base = [
        "contract_id",
        "record_id",
        "usage_date",
        "sku_name",
        "billing_origin_product",
        "usage_quantity",
    ]
    return joined.select(*base, *[k for k in keep if k not in base])


def attach_prices(
    usage: DataFrame, prices: DataFrame, price_field: str = PUBLISHED_PRICE, keep_validity: bool = False
) -> DataFrame:
    """Inner interval join of usage rows to every price version of their exact SKU in force on the usage date.

    Usage with no version in force drops out; overlapping or repeated versions repeat the usage row.
    """
    p = price_versions(prices, price_field)
    joined = usage.join(
        p,
        (usage["sku_name"] == p["price_sku"])
        & in_force_on(usage["usage_date"], p["price_start_date"], p["price_end_date"]),
        "inner",
    )
    validity = [] if keep_validity else ["price_start_time", "price_start_date", "price_end_date"]
    return joined.drop("price_sku", *validity)


def attach_discounts(rows: DataFrame, rates: DataFrame, key: str) -> DataFrame:
    """Left join of rows to rate rows on ``(contract_id, key)``, exact text; ``discount_pct`` is 0 when unmatched.

    ``key`` is the usage-side column (``billing_origin_product`` or ``sku_name``); the rate table carries the
    same kind of value in ``product_group`` or ``sku_name``. Repeated rate rows repeat the usage row.
    """
    rate_key = "product_group" if key == "billing_origin_product" else key
    r = rates.select(
        F.col("contract_id").alias("rate_contract_id"),
        F.col(rate_key).alias("rate_key"),
        F.col("discount_pct").cast(DISCOUNT_TYPE).alias("rate_pct"),
    )
    joined = rows.join(
        r,
        (rows["contract_id"] == r["rate_contract_id"]) & (rows[key] == r["rate_key"]),
        "left",
    )
    return joined.withColumn("discount_pct", F.coalesce(F.col("rate_pct"), zero_discount())).drop(
        "rate_contract_id", "rate_key", "rate_pct"
    )


def with_costs(rows: DataFrame) -> DataFrame:
    """Add exact ``list_cost_usd`` = dbus x price and ``contract_cost_usd`` = list cost x (1 - discount)."""
    list_cost = (F.col("dbus") * F.col("list_price_usd")).cast(LIST_COST_TYPE)
    return with_contract_cost(rows.withColumn("list_cost_usd", list_cost))


def with_contract_cost(rows: DataFrame) -> DataFrame:
    """Add exact ``contract_cost_usd`` = list cost x (1 - discount)."""
    cost = F.col("list_cost_usd") * one_minus(F.col("discount_pct"))
    return rows.withColumn("contract_cost_usd", cost.cast(CONTRACT_COST_TYPE))


def priced_usage(
    usage: DataFrame,
    prices: DataFrame,
    contracts: DataFrame,
    discounts: DataFrame,
    unit: str = DEFAULT_UNIT,
    *,
    discount_key: str = "billing_origin_product",
    price_field: str = PUBLISHED_PRICE,
    keep: Sequence[str] = (),
    prune_to_contract_span: bool = True,
) -> DataFrame:
    """Price every in-contract usage row at list price and at the negotiated discount.

    One row per usage row, valid contract of its account whose window holds the usage date, price version in
    force and matching discount row (or one row with discount 0 when no rate matches).

    ``discount_key="sku_name"`` looks the rate up by SKU (pass the SKU rate table as ``discounts``);
    ``price_field="effective_list.default"`` prices at the promotion-resolved price, without falling back to the
    published price. ``keep`` carries extra usage columns (for breakdowns by workspace, tag, job and so on) after
    the priced columns. ``prune_to_contract_span`` is passed to ``in_window_usage``.
    """
    rows = in_window_usage(usage, contracts, unit, keep=keep, prune_to_contract_span=prune_to_contract_span)
    rows = attach_prices(rows, prices, price_field)
    rows = attach_discounts(rows, discounts, discount_key)
    rows = rows.withColumnRenamed("billing_origin_product", "product_group").withColumnRenamed(
        "usage_quantity", "dbus"
    )
    rows = with_costs(rows)
    return rows.select(*PRICED_COLUMNS, *[k for k in keep if k not in PRICED_COLUMNS])


def covered_usage(usage: DataFrame, contracts: DataFrame, unit: str = DEFAULT_UNIT) -> DataFrame:
    """Usage rows in ``unit`` that a valid contract of their account covers, each once however many contracts do.

    Copies of a record share unit, account and day, so other usage can go before deduplication and is not shuffled.
    """
    valid = valid_contracts(contracts)
    u = within_contract_span(usage, valid).where(F.col("usage_unit") == F.lit(unit))
    windows = valid.select(F.col("account_id").alias("contract_account_id"), "contract_start", "contract_end")
    return u.join(
        windows,
        (u["account_id"] == windows["contract_account_id"])
        & u["usage_date"].between(windows["contract_start"], windows["contract_end"]),
        "left_semi",
    )


def priced_usage_deduplicated(
    usage: DataFrame,
    prices: DataFrame,
    contracts: DataFrame,
    discounts: DataFrame,
    unit: str = DEFAULT_UNIT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``priced_usage`` over usage with each ``record_id`` kept once; other repetitions still repeat rows."""
    covered = covered_usage(usage, contracts, unit)
    return priced_usage(
        deduplicate_records(covered), prices, contracts, discounts, unit, keep=keep, prune_to_contract_span=False
    )


def list_cost_per_sku(
    usage: DataFrame, prices: DataFrame, contracts: DataFrame, unit: str = DEFAULT_UNIT
) -> DataFrame:
    """List cost per contract, product group and SKU, to which any discount table can be applied afterwards."""
    rows = attach_prices(in_window_usage(usage, contracts, unit), prices)
    cost = (F.col("usage_quantity") * F.col("list_price_usd")).cast(LIST_COST_TYPE)
    return rows.groupBy("contract_id", F.col("billing_origin_product").alias("product_group"), "sku_name").agg(
        F.sum(cost).cast(LIST_COST_TYPE).alias("list_cost_usd")
    )


def priced_usage_of_accounts(
    usage: DataFrame, prices: DataFrame, contracts: DataFrame, discounts: DataFrame, unit: str = DEFAULT_UNIT
) -> DataFrame:
    """``priced_usage`` with the account, the contract's start and the start of the matched price version."""
    rows = in_window_usage(usage, contracts, unit, keep=("account_id", "contract_start"))
    rows = attach_prices(rows, prices, keep_validity=True)
    rows = attach_discounts(rows, discounts, "billing_origin_product")
    rows = rows.withColumnsRenamed({"billing_origin_product": "product_group", "usage_quantity": "dbus"})
    return with_costs(rows).select(*PRICED_COLUMNS, "account_id", "contract_start", "price_start_time")


def usage_ledger(priced: DataFrame, contracts: DataFrame) -> DataFrame:
    """Priced rows with their contract's terms appended."""
    terms = valid_contracts(contracts).select(
        F.col("contract_id").alias("terms_contract_id"),
        "contract_amount_usd",
        "contract_years",
        "expected_annual_dbu_usd",
        "contract_start",
        "contract_end",
    )
    return (
        priced.join(terms, priced["contract_id"] == terms["terms_contract_id"], "inner")
        .select(
            *PRICED_COLUMNS,
            "contract_amount_usd",
            "contract_years",
            "expected_annual_dbu_usd",
            "contract_start",
            "contract_end",
        )
    )


def effective_price_match(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Every usage row (any unit, any contract) with each price version in force on its usage date."""
    p = prices.select(
        F.col("sku_name").alias("price_sku"),
        "price_start_time",
        "price_end_time",
        utc_date("price_start_time").alias("price_start_date"),
        utc_date("price_end_time").alias("price_end_date"),
        F.col("pricing.default").alias("list_price_usd"),
        F.col("pricing.effective_list.default").alias("effective_price_usd"),
    )
    u = usage.select("record_id", "usage_date", "sku_name")
    return u.join(
        p,
        (u["sku_name"] == p["price_sku"]) & in_force_on(u["usage_date"], p["price_start_date"], p["price_end_date"]),
        "inner",
    ).select(
        "record_id",
        "usage_date",
        "sku_name",
        "price_start_time",
        "price_end_time",
        "list_price_usd",
        "effective_price_usd",
    )


def price_as_of_snapshot(prices: DataFrame, on_date) -> DataFrame:
    """Every price version in force on ``on_date`` (UTC dates)."""
    day = as_of_column(on_date)
    return prices.where(in_force_on(day, utc_date("price_start_time"), utc_date("price_end_time"))).select(
        "sku_name",
        "price_start_time",
        "price_end_time",
        F.col("pricing.default").alias("list_price_usd"),
        F.col("pricing.effective_list.default").alias("effective_price_usd"),
    )


def priced_usage_both_prices(
    usage: DataFrame, prices: DataFrame, contracts: DataFrame, discounts: DataFrame, unit: str = DEFAULT_UNIT
) -> DataFrame:
    """Priced rows carrying both the published-price cost and the promotion-resolved cost.

    One pricing pass yields both bases (same matched rows and discounts), adding ``effective_price_usd`` and
    ``effective_cost_usd`` next to the priced columns.
    """
    rows = in_window_usage(usage, contracts, unit)
    p = prices.select(
        F.col("sku_name").alias("price_sku"),
        utc_date("price_start_time").alias("price_start_date"),
        utc_date("price_end_time").alias("price_end_date"),
        F.col("pricing.default").alias("list_price_usd"),
        F.col("pricing.effective_list.default").alias("effective_price_usd"),
    )
    rows = rows.join(
        p,
        (rows["sku_name"] == p["price_sku"])
        & in_force_on(rows["usage_date"], p["price_start_date"], p["price_end_date"]),
        "inner",
    ).drop("price_sku", "price_start_date", "price_end_date")
    rows = attach_discounts(rows, discounts, "billing_origin_product")
    rows = rows.withColumnRenamed("billing_origin_product", "product_group").withColumnRenamed("usage_quantity", "dbus")
    rows = with_costs(rows)
    effective_list = (F.col("dbus") * F.col("effective_price_usd")).cast(LIST_COST_TYPE)
    rows = rows.withColumn(
        "effective_cost_usd", (effective_list * one_minus(F.col("discount_pct"))).cast(CONTRACT_COST_TYPE)
    )
    return rows.select(*PRICED_COLUMNS, "effective_price_usd", "effective_cost_usd")
