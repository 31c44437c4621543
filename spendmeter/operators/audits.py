"""Data-quality audits of the billing inputs: what pricing drops, duplicates or cannot match.

Pricing silently drops usage without a price in force, repeats usage when price versions overlap or discount keys
repeat, and pays list price when a discount key is misspelt. These jobs make each of those visible. All are joins
and aggregates on Spark; the price list is tiny and self-joins on it stay per SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmeter.functions.columns import month_start, utc_date
from spendmeter.operators.contracts import valid_contracts
from spendmeter.operators.pricing import in_force_on, in_window_usage

KNOWN_UNITS = ("DBU", "GB", "HOUR")


def _clean_upper(c):
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unpriced_usage_audit(usage: DataFrame, prices: DataFrame, contracts: DataFrame, unit: str = "DBU") -> DataFrame:
    """In-window usage that has no price version in force, with why: SKU not listed, or no version that day."""
    rows = in_window_usage(usage, contracts, unit)
    p = prices.select(
        F.col("sku_name").alias("price_sku"),
        utc_date("price_start_time").alias("ps"),
        utc_date("price_end_time").alias("pe"),
    )
    unpriced = rows.join(
        p,
        (rows["sku_name"] == p["price_sku"]) & in_force_on(rows["usage_date"], p["ps"], p["pe"]),
        "left_anti",
    )
    listed = prices.select(F.col("sku_name").alias("listed_sku")).distinct()
    flagged = unpriced.join(listed, unpriced["sku_name"] == listed["listed_sku"], "left")
    return flagged.select(
        "contract_id",
        "record_id",
        "usage_date",
        "sku_name",
        "usage_quantity",
        F.when(F.col("listed_sku").isNull(), F.lit("sku_not_listed")).otherwise(F.lit("no_version_in_force")).alias(
            "reason"
        ),
    )


def duplicate_price_matches(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """SKU-days of usage where two or more price versions are in force, multiplying priced rows."""
    days = usage.groupBy("sku_name", "usage_date").agg(F.count(F.lit(1)).alias("usage_rows"))
    p = prices.select(
        F.col("sku_name").alias("price_sku"),
        utc_date("price_start_time").alias("ps"),
        utc_date("price_end_time").alias("pe"),
    )
    matched = days.join(
        p, (days["sku_name"] == p["price_sku"]) & in_force_on(days["usage_date"], p["ps"], p["pe"]), "inner"
    )
    return (
        matched.groupBy("sku_name", "usage_date", "usage_rows")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select("sku_name", "usage_date", "versions", "usage_rows")
    )


def overlapping_price_versions(prices: DataFrame) -> DataFrame:
    """Pairs of versions of one SKU whose covered UTC dates intersect (identical rows still form a pair).

    A version covers dates ``[date(start), date(end))``; an open end covers every later date.
    """
    v = prices.select(
        "sku_name",
        "price_start_time",
        "price_end_time",
        utc_date("price_start_time").alias("s"),
        utc_date("price_end_time").alias("e"),
    )
    order = Window.partitionBy("sku_name").orderBy(
        F.col("price_start_time").asc(), F.col("price_end_time").asc_nulls_last()
    )
    v = v.withColumn("pos", F.row_number().over(order))
    a = v.alias("a")
    b = v.alias("b")
    a_e, b_e = F.col("a.e"), F.col("b.e")
    lo = F.greatest(F.col("a.s"), F.col("b.s"))
    hi = F.when(a_e.isNull(), b_e).when(b_e.isNull(), a_e).otherwise(F.least(a_e, b_e))
    pairs = a.join(
        b,
        (F.col("a.sku_name") == F.col("b.sku_name")) & (F.col("a.pos") < F.col("b.pos")),
        "inner",
    ).where(hi.isNull() | (lo < hi))
    return pairs.select(
        F.col("a.sku_name").alias("sku_name"),
        F.col("a.price_start_time").alias("a_start"),
        F.col("a.price_end_time").alias("a_end"),
        F.col("b.price_start_time").alias("b_start"),
        F.col("b.price_end_time").alias("b_end"),
        F.datediff(hi, lo).cast("int").alias("overlap_days"),
    )


def price_table_validation(prices: DataFrame) -> DataFrame:
    """Price rows that end before they start, cover no day, have no price, or are delivered more than once."""
    distinct_rows = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("occurrences"))
    s = utc_date("price_start_time")
    e = utc_date("price_end_time")
    problems = F.filter(
        F.array(
            F.when(e < s, F.lit("ends_before_start")),
            F.when(e == s, F.lit("empty_range")),
            F.when(F.col("pricing.default").isNull(), F.lit("null_price")),
            F.when(F.col("occurrences") > 1, F.lit("repeated_row")),
        ),
        lambda x: x.isNotNull(),
    )
    return distinct_rows.select(
        "sku_name", "price_start_time", "price_end_time", F.explode(problems).alias("problem"), "occurrences"
    )


def duplicate_discount_keys(discounts: DataFrame, sku_discounts: DataFrame) -> DataFrame:
    """Discount keys listed more than once per contract, and whether their rates disagree."""

    def repeated(df: DataFrame, key: str, source: str) -> DataFrame:
        return (
            df.groupBy("contract_id", F.col(key).alias("match_key"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("discount_pct").alias("distinct_rates"))
            .where(F.col("row_count") >= 2)
            .select(
                F.lit(source).alias("source"),
                "contract_id",
                "match_key",
                "row_count",
                "distinct_rates",
                (F.col("distinct_rates") > 1).alias("conflicting"),
            )
        )

    return repeated(discounts, "product_group", "discount_rates").unionByName(
        repeated(sku_discounts, "sku_name", "sku_discount_rates")
    )


def unmatched_discount_keys(usage: DataFrame, contracts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Negotiated product-group keys of valid contracts that match none of the contract's in-window usage.

    ``near_match`` is the smallest usage product group equal to the key after trimming and upper-casing.
    """
    seen = in_window_usage(usage, contracts, "DBU").select("contract_id", "billing_origin_product").distinct()
    keys = discounts.select("contract_id", "product_group").distinct()
    valid_ids = valid_contracts(contracts).select("contract_id")
    keys = keys.join(valid_ids, "contract_id", "left_semi")
    unmatched = keys.join(
        seen,
        (keys["contract_id"] == seen["contract_id"]) & (keys["product_group"] == seen["billing_origin_product"]),
        "left_anti",
    )
    candidates = seen.select(
        F.col("contract_id").alias("cand_contract"),
        F.col("billing_origin_product").alias("cand"),
        _clean_upper(F.col("billing_origin_product")).alias("cand_norm"),
    )
    joined = unmatched.join(
        candidates,
        (unmatched["contract_id"] == candidates["cand_contract"])
        & (_clean_upper(unmatched["product_group"]) == candidates["cand_norm"]),
        "left",
    )
    return joined.groupBy("contract_id", "product_group").agg(F.min("cand").alias("near_match"))


def sku_name_near_misses(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage SKU names that miss the price list only by case or surrounding white space."""
    names = usage.groupBy("sku_name").agg(F.count(F.lit(1)).alias("usage_rows"))
    listed = prices.select(F.col("sku_name").alias("listed_sku")).distinct()
    missing = names.join(listed, names["sku_name"] == listed["listed_sku"], "left_anti")
    listed_norm = listed.withColumn("norm", _clean_upper(F.col("listed_sku")))
    joined = missing.join(listed_norm, _clean_upper(missing["sku_name"]) == listed_norm["norm"], "inner")
    return joined.groupBy("sku_name", "usage_rows").agg(F.min("listed_sku").alias("listed_sku")).select(
        "sku_name", "listed_sku", "usage_rows"
    )


def usage_rule_reasons() -> F.Column:
    """Sorted, distinct reasons a raw usage row breaks the validation rules (empty when it breaks none)."""
    sku = F.col("sku_name")
    checks = F.array(
        F.when(F.col("usage_quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("usage_end_time") < F.col("usage_start_time"), F.lit("end_before_start")),
        F.when(
            F.col("usage_date").isNull() | (F.col("usage_date") != utc_date("usage_start_time")),
            F.lit("date_mismatch"),
        ),
        F.when(
            F.col("usage_unit").isNull() | ~F.col("usage_unit").isin(*KNOWN_UNITS), F.lit("unknown_unit")
        ),
        F.when(F.col("billing_origin_product").isNull(), F.lit("null_product")),
        F.when(sku.rlike(r"^\s|\s$") | sku.rlike(r"\p{Ll}"), F.lit("unclean_sku")),
    )
    return F.array_sort(F.array_distinct(F.filter(checks, lambda x: x.isNotNull())))


def validate_usage(usage: DataFrame) -> DataFrame:
    """Usage rows with a ``reasons`` array; rows with an empty array pass."""
    return usage.withColumn("reasons", usage_rule_reasons())


def row_fingerprints(columns) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit hashes of a whole row, rendered with field names so NULLs and values cannot trade
    places, and with timestamps in full. Rows that differ anywhere get a different pair except with probability about
    2^-128."""
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.xxhash64(text), F.xxhash64(F.concat(F.lit("#"), text))


def repeated_delivery_report(usage: DataFrame) -> DataFrame:
    """Record ids delivered more than once: number of copies, whether they agree, and the extra quantity.

    One two-phase aggregation per ``record_id`` over two hashes of the whole row: copies agree when the smallest and
    largest value of each are equal. Only ids and a few numbers cross the shuffle, never whole rows, and plain numbers
    let Spark aggregate by hashing, without a sort.
    """
    first, second = row_fingerprints(usage.columns)
    g = usage.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(first).alias("first_min"),
        F.max(first).alias("first_max"),
        F.min(second).alias("second_min"),
        F.max(second).alias("second_max"),
        F.count("usage_quantity").alias("q_count"),
        F.min("usage_quantity").alias("q_min"),
        F.max("usage_quantity").alias("q_max"),
        F.sum("usage_quantity").alias("q_sum"),
    )
    consistent = (F.col("q_count") == F.col("copies")) & (F.col("q_min") == F.col("q_max"))
    return g.where(F.col("copies") > 1).select(
        "record_id",
        "copies",
        F.expr("first_min = first_max and second_min = second_max").alias("identical"),
        F.when(consistent, (F.col("q_sum") - F.col("q_min")).cast("decimal(28,6)")).alias("extra_quantity"),
    )


def uncovered_usage(usage: DataFrame, contracts: DataFrame, unit: str = "DBU") -> DataFrame:
    """Usage in ``unit`` that no valid contract of its account covers, per account and month."""
    u = usage.where(F.col("usage_unit") == F.lit(unit))
    c = valid_contracts(contracts).select(
        F.col("account_id").alias("c_account"), "contract_start", "contract_end"
    )
    uncovered = u.join(
        c,
        (u["account_id"] == c["c_account"])
        & (u["usage_date"] >= c["contract_start"])
        & (u["usage_date"] <= c["contract_end"]),
        "left_anti",
    )
    accounts = valid_contracts(contracts).select(F.col("account_id").alias("acct")).distinct()
    g = uncovered.groupBy("account_id", month_start("usage_date").alias("month")).agg(
        F.count(F.lit(1)).alias("usage_rows"), F.sum("usage_quantity").alias("dbus")
    )
    return g.join(accounts, g["account_id"] == accounts["acct"], "left").select(
        "account_id", "month", "usage_rows", "dbus", F.col("acct").isNotNull().alias("has_contract")
    )


def discount_lookup(usage: DataFrame, contracts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Which negotiated discount applies to each product group seen in a contract's in-window usage."""
    seen = in_window_usage(usage, contracts, "DBU").select("contract_id", "billing_origin_product").distinct()
    rates = discounts.groupBy("contract_id", "product_group").agg(
        F.count(F.lit(1)).alias("n"), F.max("discount_pct").alias("rate")
    )
    joined = seen.join(
        rates,
        (seen["contract_id"] == rates["contract_id"]) & (seen["billing_origin_product"] == rates["product_group"]),
        "left",
    )
    matches = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    pct = (
        F.when(matches == 0, F.lit(0).cast("decimal(5,4)"))
        .when(matches == 1, F.coalesce(F.col("rate"), F.lit(0).cast("decimal(5,4)")))
        .otherwise(F.lit(None).cast("decimal(5,4)"))
    )
    return joined.select(
        seen["contract_id"],
        F.col("billing_origin_product").alias("product_group"),
        matches.alias("matches"),
        pct.alias("discount_pct"),
    )


def late_arrival_report(usage: DataFrame, contracts: DataFrame, unit: str = "DBU") -> DataFrame:
    """In-window usage per contract and landing-delay bucket (days from usage date to ingestion date)."""
    rows = in_window_usage(usage, contracts, unit, keep=("ingestion_date",))
    lag = F.datediff("ingestion_date", "usage_date")
    bucket = (
        F.when(lag < 0, F.lit("negative"))
        .when(lag == 0, F.lit("0"))
        .when(lag == 1, F.lit("1"))
        .when(lag == 2, F.lit("2"))
        .when(lag <= 7, F.lit("3-7"))
        .when(lag <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )
    return rows.groupBy("contract_id", bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("usage_rows"), F.sum("usage_quantity").alias("dbus")
    )


def unit_usage_summary(usage: DataFrame, contracts: DataFrame, priced_unit: str = "DBU") -> DataFrame:
    """In-window usage per contract and unit (exact text), showing what the unit filter leaves out."""
    rows = in_window_usage(usage, contracts, None, keep=("usage_unit",))
    return rows.groupBy("contract_id", "usage_unit").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("usage_quantity").alias("quantity"),
    ).withColumn("priced", F.coalesce(F.col("usage_unit") == F.lit(priced_unit), F.lit(False)))


def price_change_log(prices: DataFrame) -> DataFrame:
    """Every list price change per SKU: old and new price and the relative change in percent."""
    from spendmeter.functions.columns import ratio_pct

    d = prices.distinct()
    w = Window.partitionBy("sku_name").orderBy(
        F.col("price_start_time").asc(),
        F.col("price_end_time").asc_nulls_last(),
        F.col("pricing.default").asc_nulls_last(),
    )
    with_prev = d.select(
        "sku_name",
        F.col("price_start_time").alias("changed_at"),
        F.lag("pricing.default").over(w).alias("old_price"),
        F.col("pricing.default").alias("new_price"),
        F.row_number().over(w).alias("pos"),
    ).where(F.col("pos") > 1)
    change = ratio_pct(F.col("new_price") - F.col("old_price"), F.col("old_price"))
    return with_prev.select("sku_name", "changed_at", "old_price", "new_price", change.alias("change_pct"))


def current_price_per_sku(prices: DataFrame, on_date) -> DataFrame:
    """SKUs with exactly one version in force on ``on_date``, and that version's published price."""
    from spendmeter.operators.pricing import price_as_of_snapshot

    snap = price_as_of_snapshot(prices, on_date)
    return (
        snap.groupBy("sku_name")
        .agg(F.count(F.lit(1)).alias("n"), F.max("list_price_usd").alias("current_price"))
        .where(F.col("n") == 1)
        .select("sku_name", "current_price")
    )
