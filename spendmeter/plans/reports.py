"""Spend reports over priced usage.

Every report takes the priced rows (see ``spendmeter.operators.pricing.priced_usage``) and, where it echoes contract
terms or lists contracts without usage, the contracts table. Each is a ``groupBy`` with Spark's two-phase hash
aggregation, so a hot contract, SKU or workspace is pre-aggregated map-side before the shuffle; windows only run over
already-aggregated rows (one per group), never over raw usage.

Sums stay exact decimals and are rounded (half away from zero) only after summing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmeter.functions.columns import CONTRACT_COST_TYPE, money_round, month_start, one_minus, ratio_pct, utc_hour
from spendmeter.functions.money import NARROW_COST, exact_diff, exact_mean
from spendmeter.operators.contracts import valid_contracts
from spendmeter.operators.pricing import attach_discounts, with_contract_cost


def contract_kpis(priced: DataFrame, contracts: DataFrame) -> DataFrame:
    """Headline figures per valid contract: spent, list cost, remaining, percent consumed and monthly run rate.

    Contracts without priced rows still get a row, with NULL measures. The run rate divides by the span of observed
    usage (at least one day) and counts a month as 30 days.
    """
    totals = priced.groupBy("contract_id").agg(
        F.sum("contract_cost_usd").alias("spent_to_date_usd"),
        F.sum("list_cost_usd").alias("list_cost_to_date_usd"),
        F.max("usage_date").alias("latest_usage_date"),
        F.min("usage_date").alias("earliest_usage_date"),
    )
    c = valid_contracts(contracts)
    joined = c.join(totals, "contract_id", "left")
    span = F.greatest(F.datediff("latest_usage_date", "earliest_usage_date") + F.lit(1), F.lit(1))
    burn = F.col("spent_to_date_usd") / span * F.lit(30)
    return joined.select(
        "contract_id",
        "contract_amount_usd",
        "contract_end",
        "contract_start",
        "expected_annual_dbu_usd",
        "spent_to_date_usd",
        "list_cost_to_date_usd",
        (F.col("contract_amount_usd") - F.col("spent_to_date_usd").cast("double")).alias("remaining_usd"),
        ratio_pct("spent_to_date_usd", "contract_amount_usd").alias("pct_consumed"),
        money_round(burn, 2).alias("avg_monthly_burn_usd"),
        "latest_usage_date",
        "earliest_usage_date",
    )


def monthly_spend(priced: DataFrame) -> DataFrame:
    """Spend and quantity per contract, calendar month and product group."""
    return priced.groupBy("contract_id", month_start("usage_date").alias("month"), "product_group").agg(
        money_round(F.sum("contract_cost_usd"), 2).alias("contract_cost_usd"),
        money_round(F.sum("dbus"), 1).alias("dbus"),
    )


def product_spend(priced: DataFrame) -> DataFrame:
    """Spend per product group with the plain mean discount and its share of the contract's total spend."""
    per_group = priced.groupBy("contract_id", "product_group").agg(
        F.sum("dbus").alias("dbus_sum"),
        F.sum("list_cost_usd").alias("list_sum"),
        F.sum("contract_cost_usd").alias("cost_sum"),
        exact_mean("discount_pct").alias("mean_discount"),
    )
    contract_total = F.sum("cost_sum").over(Window.partitionBy("contract_id"))
    return per_group.select(
        "contract_id",
        "product_group",
        money_round("dbus_sum", 1).alias("dbus"),
        money_round("list_sum", 2).alias("list_cost_usd"),
        money_round("cost_sum", 2).alias("contract_cost_usd"),
        F.round(F.col("mean_discount") * F.lit(100), 1).cast("double").alias("avg_discount_pct"),
        ratio_pct(F.col("cost_sum"), contract_total).alias("pct_of_total"),
    )


def sku_detail(priced: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` costliest (product group, SKU) pairs of each contract, ranked 1, 2, 3, ...

    Ranking uses the rounded cost (NULL last), then product group and SKU ascending with NULLs last. The window runs
    over one row per pair, so its partitions are bounded by the number of SKUs.
    """
    pairs = priced.groupBy("contract_id", "product_group", "sku_name").agg(
        money_round(F.sum("dbus"), 1).alias("dbus"),
        money_round(exact_mean("list_price_usd"), 4).alias("avg_list_price"),
        F.round(exact_mean("discount_pct") * F.lit(100), 1).cast("double").alias("discount_pct"),
        money_round(F.sum("list_cost_usd"), 2).alias("list_cost_usd"),
        money_round(F.sum("contract_cost_usd"), 2).alias("contract_cost_usd"),
    )
    order = Window.partitionBy("contract_id").orderBy(
        F.col("contract_cost_usd").desc_nulls_last(),
        F.col("product_group").asc_nulls_last(),
        F.col("sku_name").asc_nulls_last(),
    )
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= limit)
    return ranked.select(
        "contract_id",
        "rank",
        "product_group",
        "sku_name",
        "dbus",
        "avg_list_price",
        "discount_pct",
        "list_cost_usd",
        "contract_cost_usd",
    )


def daily_spend(priced: DataFrame) -> DataFrame:
    """Contract and list spend and quantity per contract and usage day (days without priced rows are absent)."""
    return priced.groupBy("contract_id", "usage_date").agg(
        F.sum("contract_cost_usd").alias("daily_spend"),
        F.sum("list_cost_usd").alias("daily_list_cost"),
        F.sum("dbus").alias("dbus"),
    )


def spend_by_workspace(priced: DataFrame) -> DataFrame:
    """Spend and quantity per contract and workspace, for chargeback inside an account."""
    return priced.groupBy("contract_id", "workspace_id").agg(
        F.sum("dbus").alias("dbus"),
        F.sum("list_cost_usd").alias("list_cost_usd"),
        F.sum("contract_cost_usd").alias("contract_cost_usd"),
    )


def workspace_ranking(priced: DataFrame) -> DataFrame:
    """Workspaces of each contract ranked by spend, equal spend sharing a rank, with no gaps."""
    ws = spend_by_workspace(priced)
    order = Window.partitionBy("contract_id").orderBy(F.col("contract_cost_usd").desc_nulls_last())
    return ws.select(
        "contract_id", "workspace_id", "contract_cost_usd", F.dense_rank().over(order).cast("int").alias("rank")
    )


def _clean(c):
    """Trim white space at both ends (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_principal(col: str = "identity_metadata.run_as"):
    """``run_as`` trimmed and lower-cased, so one principal spelled two ways is one group."""
    return F.lower(_clean(F.col(col)))


def tag_key_of(tag):
    """Key of a ``key=value`` tag: text before the first '=', trimmed and lower-cased."""
    return F.lower(_clean(F.substring_index(tag, "=", 1)))


def tag_value_of(tag):
    """Value of a ``key=value`` tag: text after the first '=', trimmed, case kept; '' when there is no '='."""
    pos = F.instr(tag, "=")
    return F.when(pos > 0, _clean(F.substring(tag, pos + F.lit(1), F.lit(1 << 30)))).otherwise(
        F.when(tag.isNotNull(), F.lit(""))
    )


def spend_by_tag(priced: DataFrame) -> DataFrame:
    """Spend per contract, tag key and tag value; a row counts once under each of its distinct tags.

    Rows with NULL or empty tags count under (NULL, NULL). Tags are parsed with higher-order functions, JVM-side.
    """
    parsed = F.array_distinct(
        F.transform(
            "custom_tags",
            lambda t: F.struct(
                tag_key_of(t).alias("tag_key"),
                tag_value_of(t).alias("tag_value"),
            ),
        )
    )
    rows = priced.select("contract_id", "contract_cost_usd", F.explode_outer(parsed).alias("tag"))
    keys = (F.col("tag.tag_key").alias("tag_key"), F.col("tag.tag_value").alias("tag_value"))
    return rows.groupBy("contract_id", *keys).agg(
        F.sum("contract_cost_usd").alias("contract_cost_usd"), F.count(F.lit(1)).alias("priced_rows")
    )


def tag_coverage(priced: DataFrame, contracts: DataFrame, tag_key: str = "cost_center") -> DataFrame:
    """Share of each valid contract's spend whose usage carries the tag ``tag_key`` (case and blanks ignored)."""
    wanted = tag_key.strip().lower()
    tagged = F.coalesce(F.exists("custom_tags", lambda t: tag_key_of(t) == F.lit(wanted)), F.lit(False))
    sums = priced.groupBy("contract_id").agg(
        F.sum("contract_cost_usd").alias("total_sum"),
        F.sum(F.when(tagged, F.col("contract_cost_usd"))).alias("tagged_sum"),
    )
    c = valid_contracts(contracts).select("contract_id")
    joined = c.join(sums, "contract_id", "left")
    total = F.coalesce(F.col("total_sum"), F.lit(0).cast("decimal(38,16)")).cast("decimal(38,16)")
    tagged_cost = F.coalesce(F.col("tagged_sum"), F.lit(0).cast("decimal(38,16)")).cast("decimal(38,16)")
    return joined.select(
        "contract_id",
        total.alias("total_cost"),
        tagged_cost.alias("tagged_cost"),
        ratio_pct(tagged_cost, total).alias("coverage_pct"),
    )


def chargeback_statement(priced: DataFrame, tag_key: str = "cost_center") -> DataFrame:
    """Each contract's whole monthly spend, charged to the cost centres named by the tag ``tag_key``.

    A row belongs to the first value, not empty, that it has for the key. What a workspace spends without such a tag is shared
    among the cost centres with spend above 0 there in that month, in proportion to it. Where there is none, it is charged to
    ``cost_center`` NULL. So the statement adds up to what the contract burned. Rows without a cost are left out.
    """
    wanted = tag_key.strip().lower()
    named = F.filter("custom_tags", lambda t: (tag_key_of(t) == F.lit(wanted)) & (tag_value_of(t) != ""))
    cost, untagged = F.col("cost"), F.col("cost_center").isNull()
    sums = priced.where("contract_cost_usd is not null").groupBy(
        "contract_id", month_start("usage_date").alias("month"), "workspace_id",
        tag_value_of(F.get(named, F.lit(0))).alias("cost_center"),
    ).agg(F.sum("contract_cost_usd").alias("cost"))
    place = Window.partitionBy("contract_id", "month", "workspace_id")
    bears = F.when(~untagged & (cost > 0), cost)
    to_share = F.coalesce(F.sum(F.when(untagged, cost)).over(place).cast("double"), F.lit(0.0))
    shares = sums.withColumns({"borne": F.sum(bears).over(place), "to_share": to_share}).where(~untagged | F.col("borne").isNull())
    part = F.coalesce(bears.cast("double") / F.col("borne").cast("double"), F.lit(0.0))
    direct = F.coalesce(F.sum(F.when(~untagged, cost)), F.lit(0).cast(CONTRACT_COST_TYPE)).cast(CONTRACT_COST_TYPE)
    charged = shares.groupBy("contract_id", "month", "cost_center").agg(
        direct.alias("direct_usd"),
        F.sum(F.col("to_share") * F.when(untagged, 1.0).otherwise(part)).alias("shared_usd"),
    )
    return charged.withColumn("total_usd", F.col("direct_usd").cast("double") + F.col("shared_usd"))


def spend_by_job(priced: DataFrame) -> DataFrame:
    """Spend, quantity and number of distinct runs per contract and scheduled job."""
    rows = priced.where(F.col("usage_metadata.job_id").isNotNull())
    return rows.groupBy("contract_id", F.col("usage_metadata.job_id").alias("job_id")).agg(
        F.sum("contract_cost_usd").alias("contract_cost_usd"),
        F.sum("dbus").alias("dbus"),
        F.countDistinct("usage_metadata.job_run_id").alias("runs"),
    )


def spend_by_compute_resource(priced: DataFrame) -> DataFrame:
    """Spend per cluster, SQL warehouse or serving endpoint; a row counts under each resource it names."""
    resources = F.filter(
        F.array(
            F.struct(F.lit("cluster").alias("resource_type"), F.col("usage_metadata.cluster_id").alias("resource_id")),
            F.struct(F.lit("warehouse").alias("resource_type"), F.col("usage_metadata.warehouse_id").alias("resource_id")),
            F.struct(F.lit("endpoint").alias("resource_type"), F.col("usage_metadata.endpoint_name").alias("resource_id")),
        ),
        lambda r: r["resource_id"].isNotNull(),
    )
    rows = priced.select("contract_id", "contract_cost_usd", "dbus", F.explode(resources).alias("r"))
    return rows.groupBy(
        "contract_id", F.col("r.resource_type").alias("resource_type"), F.col("r.resource_id").alias("resource_id")
    ).agg(F.sum("contract_cost_usd").alias("contract_cost_usd"), F.sum("dbus").alias("dbus"))


def spend_by_principal(priced: DataFrame) -> DataFrame:
    """Spend per principal the work ran as (trimmed, lower-cased); a missing principal is its own group."""
    return priced.groupBy("contract_id", normalized_principal().alias("run_as")).agg(
        F.sum("contract_cost_usd").alias("contract_cost_usd"),
        F.sum("dbus").alias("dbus"),
        F.count(F.lit(1)).alias("priced_rows"),
    )


def spend_by_cloud(priced: DataFrame) -> DataFrame:
    """Contract and list spend per cloud and month."""
    return priced.groupBy("contract_id", "cloud", month_start("usage_date").alias("month")).agg(
        F.sum("list_cost_usd").alias("list_cost_usd"), F.sum("contract_cost_usd").alias("contract_cost_usd")
    )


def spend_by_record_type(priced: DataFrame) -> DataFrame:
    """Spend split into original records, retractions and restatements (retractions net off, nothing clamped)."""
    return priced.groupBy("contract_id", "record_type").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.sum("dbus").alias("dbus"),
        F.sum("contract_cost_usd").alias("contract_cost_usd"),
    )


def top_skus_per_group(priced: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` costliest SKUs within each contract and product group (unrounded spend, NULL last, then SKU)."""
    per_sku = priced.groupBy("contract_id", "product_group", "sku_name").agg(
        F.sum("contract_cost_usd").alias("contract_cost_usd")
    )
    order = Window.partitionBy("contract_id", "product_group").orderBy(
        F.col("contract_cost_usd").desc_nulls_last(), F.col("sku_name").asc_nulls_last()
    )
    ranked = per_sku.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("contract_id", "product_group", "rank", "sku_name", "contract_cost_usd")


def month_over_month_growth(priced: DataFrame) -> DataFrame:
    """Monthly spend per contract and product group with the change from the calendar month just before."""
    monthly = priced.groupBy("contract_id", "product_group", month_start("usage_date").alias("month")).agg(
        F.sum("contract_cost_usd").alias("spend")
    )
    w = Window.partitionBy("contract_id", "product_group").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_spend = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("spend").over(w))
    with_prev = monthly.withColumn("prev_spend", prev_spend)
    growth = ratio_pct(exact_diff(F.col("spend"), F.col("prev_spend")), F.col("prev_spend"))
    return with_prev.select("contract_id", "product_group", "month", "spend", "prev_spend", growth.alias("growth_pct"))


def contract_year_spend(priced: DataFrame, contracts: DataFrame) -> DataFrame:
    """Spend in each 365-day contract year (the end date joins the last year) against the expected annual burn."""
    c = valid_contracts(contracts)
    years = c.select(
        "contract_id",
        "expected_annual_dbu_usd",
        F.explode(F.sequence(F.lit(1), F.col("contract_years"))).alias("contract_year"),
    )
    terms = c.select(
        F.col("contract_id").alias("cid"), F.col("contract_start").alias("cstart"), F.col("contract_years").alias("cyears")
    )
    rows = priced.join(terms, priced["contract_id"] == terms["cid"], "inner")
    year_of = F.least(
        F.floor(F.datediff("usage_date", "cstart") / F.lit(365)).cast("int") + F.lit(1), F.col("cyears")
    )
    per_year = rows.groupBy("contract_id", year_of.alias("contract_year")).agg(
        F.sum("contract_cost_usd").alias("year_sum")
    )
    joined = years.join(per_year, ["contract_id", "contract_year"], "left")
    spend = F.coalesce(F.col("year_sum"), F.lit(0).cast("decimal(38,16)")).cast("decimal(38,16)")
    return joined.select(
        "contract_id",
        F.col("contract_year").cast("int").alias("contract_year"),
        spend.alias("spend"),
        "expected_annual_dbu_usd",
        (spend.cast("double") - F.col("expected_annual_dbu_usd")).alias("variance_usd"),
    )


def cross_contract_sku_price_paid(priced: DataFrame) -> DataFrame:
    """Average price actually paid per unit of each SKU over all contracts."""
    costed = F.col("contract_cost_usd").isNotNull()
    per_sku = priced.groupBy("sku_name").agg(
        F.sum(F.when(costed, F.col("dbus"))).alias("dbus"),
        F.sum("contract_cost_usd").alias("contract_cost_usd"),
        F.countDistinct("contract_id").alias("contracts"),
    )
    cost = F.col("contract_cost_usd").cast("decimal(30,16)")  # narrower, so that the quotient keeps 18 places
    avg_paid = F.round(F.try_divide(cost, F.when(F.col("dbus") != 0, F.col("dbus").cast("decimal(22,6)"))), 6)
    return per_sku.select(
        "sku_name", "dbus", "contract_cost_usd", avg_paid.cast("decimal(38,6)").alias("avg_paid_per_unit"), "contracts"
    )


def savings_by_month(priced: DataFrame) -> DataFrame:
    """Monthly list cost, contract cost and the savings the negotiated discounts bring."""
    m = priced.groupBy("contract_id", month_start("usage_date").alias("month")).agg(
        F.sum("list_cost_usd").alias("list_cost_usd"), F.sum("contract_cost_usd").alias("contract_cost_usd")
    )
    return m.withColumn("savings_usd", exact_diff(F.col("list_cost_usd"), F.col("contract_cost_usd")))


def effective_discount_rate(priced: DataFrame) -> DataFrame:
    """Spend-weighted discount obtained per product group, next to the plain row average of the rates."""
    g = priced.groupBy("contract_id", "product_group").agg(
        F.sum("list_cost_usd").alias("list_cost_usd"),
        F.sum("contract_cost_usd").alias("contract_cost_usd"),
        exact_mean("discount_pct").alias("mean_discount"),
    )
    obtained = exact_diff(F.col("list_cost_usd"), F.col("contract_cost_usd"))
    return g.select(
        "contract_id",
        "product_group",
        "list_cost_usd",
        "contract_cost_usd",
        ratio_pct(obtained, F.col("list_cost_usd")).alias("effective_discount_pct"),
        F.round(F.col("mean_discount") * F.lit(100), 2).cast("double").alias("row_avg_discount_pct"),
    )


def weekday_spend_profile(priced: DataFrame) -> DataFrame:
    """Spend by ISO day of week (1 = Monday) with the number of distinct active days of that weekday."""
    return priced.groupBy("contract_id", (F.weekday("usage_date") + F.lit(1)).cast("int").alias("weekday")).agg(
        F.sum("contract_cost_usd").alias("contract_cost_usd"), F.countDistinct("usage_date").alias("active_days")
    )


def hourly_usage_profile(priced: DataFrame) -> DataFrame:
    """Spend and quantity by the UTC hour the metered usage started."""
    return priced.groupBy("contract_id", utc_hour("usage_start_time").alias("hour")).agg(
        F.sum("dbus").alias("dbus"), F.sum("contract_cost_usd").alias("contract_cost_usd")
    )


def spend_as_known_on(priced: DataFrame, contracts: DataFrame, known_on) -> DataFrame:
    """Per valid contract, spend counting only usage landed by ``known_on`` against the spend known now."""
    known = F.col("ingestion_date") <= F.lit(known_on)
    sums = priced.groupBy("contract_id").agg(
        F.sum(F.when(known, F.col("contract_cost_usd"))).alias("known_sum"),
        F.sum("contract_cost_usd").alias("total_sum"),
    )
    joined = valid_contracts(contracts).select("contract_id").join(sums, "contract_id", "left")
    zero = F.lit(0).cast("decimal(38,16)")
    spent_known = F.coalesce(F.col("known_sum"), zero).cast("decimal(38,16)")
    spent_total = F.coalesce(F.col("total_sum"), zero).cast("decimal(38,16)")
    return joined.select(
        "contract_id",
        spent_known.alias("spent_known"),
        spent_total.alias("spent_total"),
        exact_diff(spent_total, spent_known).alias("late_spend"),
    )


def contract_burn_leaderboard(kpis: DataFrame, contracts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` contracts with the highest percent consumed (ties by contract id), ranked from 1.

    A distributed top-n (``orderBy().limit()`` plans as TakeOrderedAndProject), then numbering the n kept rows.
    """
    top = (
        kpis.where(F.col("pct_consumed").isNotNull())
        .select("contract_id", "pct_consumed", "spent_to_date_usd")
        .orderBy(F.col("pct_consumed").desc(), F.col("contract_id").asc())
        .limit(n)
    )
    accounts = contracts.select(F.col("contract_id").alias("cid"), "account_id")
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("pct_consumed").desc(), F.col("contract_id").asc())).cast("int")
    )
    return ranked.join(accounts, ranked["contract_id"] == accounts["cid"], "left").select(
        "rank", "contract_id", "account_id", "pct_consumed", "spent_to_date_usd"
    )


def discount_basis_comparison(
    list_costs: DataFrame, group_rates: DataFrame, sku_rates: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Per valid contract, spend with discounts keyed by product group against discounts keyed by SKU.

    ``list_costs`` comes from ``pricing.list_cost_per_sku``. Each of its rows is discounted twice, under a key of
    either kind, so usage is priced once.
    """

    def keyed(kind: str, column: str):
        return F.concat(F.lit(f"{kind}:"), column)

    both = list_costs.select(
        "contract_id",
        "list_cost_usd",
        F.inline(
            F.array(
                F.struct(F.lit("group").alias("basis"), keyed("group", "product_group").alias("rate_of")),
                F.struct(F.lit("sku").alias("basis"), keyed("sku", "sku_name").alias("rate_of")),
            )
        ),
    )
    rates = group_rates.select("contract_id", keyed("group", "product_group").alias("rate_of"), "discount_pct").union(
        sku_rates.select("contract_id", keyed("sku", "sku_name").alias("rate_of"), "discount_pct")
    )
    costs = with_contract_cost(attach_discounts(both, rates, "rate_of"))
    sums = costs.groupBy("contract_id").agg(
        *[F.sum(F.when(F.col("basis") == b, F.col("contract_cost_usd"))).alias(b) for b in ("group", "sku")]
    )
    zero = F.lit(0).cast("decimal(38,16)")
    gb, sb = (F.coalesce(F.col(b), zero).cast("decimal(38,16)") for b in ("group", "sku"))
    return valid_contracts(contracts).select("contract_id").join(sums, "contract_id", "left").select(
        "contract_id", gb.alias("group_basis_cost"), sb.alias("sku_basis_cost"), exact_diff(sb, gb).alias("difference")
    )


def records_counted_once(priced: DataFrame, period: Column) -> DataFrame:
    """Per account, ``period`` and record: the one priced row it ``counted`` by, and what all of them ``reported``.

    ``priced`` comes from ``pricing.priced_usage_of_accounts``. A record that several rows price counts by the contract
    that started first, then the latest price version, the lowest price and the highest discount. Copies of a record are
    identical, so each has one account and day, and one aggregation per record yields both figures.
    """
    order = F.struct(
        "contract_start",
        "contract_id",
        -F.unix_micros("price_start_time"),
        F.col("list_price_usd").isNull(),
        "list_price_usd",
        -F.col("discount_pct"),
    )
    return priced.groupBy("account_id", period, "record_id").agg(
        F.min_by(F.struct("dbus", "list_cost_usd", "contract_cost_usd"), order).alias("counted"),
        F.sum("contract_cost_usd").alias("reported"),
    )


def account_spend_rollup(priced: DataFrame) -> DataFrame:
    """Spend per account and month with each usage record counted once, next to the sum of the contract reports."""
    records = records_counted_once(priced, month_start("usage_date").alias("month"))
    sums = records.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("counted.dbus").alias("dbus"),
        F.sum("counted.list_cost_usd").alias("list_cost_usd"),
        F.sum("counted.contract_cost_usd").alias("contract_cost_usd"),
        F.sum("reported").alias("reported_usd"),
    )
    return sums.withColumn("difference_usd", exact_diff(F.col("reported_usd"), F.col("contract_cost_usd")))


def monthly_close(priced: DataFrame, close_days: int = 5) -> DataFrame:
    """Spend per accounting month, with months closing ``close_days`` days after their end.

    Usage that lands in time is booked in its own month, later usage as an adjustment in the first month still open when it
    lands. So a closed month keeps its figures. ``priced`` carries ``ingestion_date`` and has each record once.
    """
    if close_days < 0:
        raise ValueError("a month closes on its last day at the earliest")
    own = month_start("usage_date")
    booked = F.greatest(own, month_start(F.date_sub("ingestion_date", close_days)))
    cost, none = F.col("contract_cost_usd"), F.lit(0).cast(NARROW_COST)
    sums = priced.withColumn("on_time", own == booked).groupBy("contract_id", booked.alias("booked_month")).agg(
        *[F.coalesce(F.sum(F.when(F.col("on_time") == on_time, cost)).cast(NARROW_COST), none).alias(name)
          for name, on_time in (("on_time_usd", True), ("adjustment_usd", False))]
    )
    total = (F.col("on_time_usd") + F.col("adjustment_usd")).cast(CONTRACT_COST_TYPE)
    return sums.select(
        "contract_id",
        "booked_month",
        *[F.col(c).cast(CONTRACT_COST_TYPE).alias(c) for c in ("on_time_usd", "adjustment_usd")],
        total.alias("booked_usd"),
    )


def spend_change_drivers(priced: DataFrame) -> DataFrame:
    """Each contract's change in spend from month to month, split by cause.

    For a SKU used in the month before, what the change in quantity would have cost at that month's average price counts
    as ``volume_usd`` and the rest of its change as ``price_usd``; the change of any other SKU is ``new_usd``. A SKU no
    longer used is thus less volume. Months without usage between the first and the last are included.

    Every SKU's month is counted twice, as itself and as the month before the next, so one aggregation brings both
    months together without joining the usage to itself.
    """
    rows = priced.where(F.col("contract_cost_usd").isNotNull())
    monthly = rows.groupBy("contract_id", "sku_name", month_start("usage_date").alias("month")).agg(
        F.sum("dbus").alias("q"), F.sum("contract_cost_usd").alias("c")
    )
    both = monthly.withColumn("later", F.explode(F.array(F.lit(False), F.lit(True))))
    month = F.when(F.col("later"), F.add_months("month", 1)).otherwise(F.col("month"))
    sums = [F.coalesce(F.sum(F.when(F.col("later") == before, F.col(v))), F.lit(0)).cast(t).alias(v + "0" * before)
            for v, t in (("q", "decimal(28,6)"), ("c", NARROW_COST)) for before in (False, True)]
    skus = both.groupBy("contract_id", "sku_name", month.alias("month")).agg(*sums)
    at_old_price = F.when(F.col("q") == F.col("q0"), F.col("c0")).otherwise(
        F.try_divide(F.col("c0").cast("double") * F.col("q").cast("double"), F.col("q0").cast("double")).cast(NARROW_COST))
    known = F.col("q0") > 0
    parts = skus.select(
        "contract_id",
        "month",
        exact_diff(F.col("c"), F.col("c0")).alias("change_usd"),
        F.when(known, exact_diff(at_old_price, F.col("c0"))).alias("volume_usd"),
        F.when(known, exact_diff(F.col("c"), at_old_price)).alias("price_usd"),
        F.when(~known, exact_diff(F.col("c"), F.col("c0"))).alias("new_usd"),
    )
    columns = ("change_usd", "volume_usd", "price_usd", "new_usd")
    totals = parts.groupBy("contract_id", "month").agg(*[F.sum(c).alias(c) for c in columns])
    span = monthly.groupBy("contract_id").agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first < last")
    offsets = F.sequence(F.lit(1), F.months_between("last", "first").cast("int"))
    months = span.select("contract_id", F.explode(F.transform(offsets, lambda i: F.add_months("first", i))).alias("month"))
    return months.join(totals, ["contract_id", "month"], "left").select(
        "contract_id", "month", *[money_round(F.coalesce(c, F.lit(0).cast(CONTRACT_COST_TYPE)), 2).alias(c) for c in columns]
    )


def promo_price_spread(priced_both: DataFrame) -> DataFrame:
    """Per contract and SKU, cost at the published price against cost at the promotion-resolved price.

    ``priced_both`` carries ``contract_cost_usd`` and ``effective_cost_usd`` computed on the same priced rows, so
    one pricing pass serves both bases.
    """
    g = priced_both.groupBy("contract_id", "sku_name").agg(
        F.sum("contract_cost_usd").alias("list_basis_cost"), F.sum("effective_cost_usd").alias("effective_basis_cost")
    )
    return g.withColumn("spread", exact_diff(F.col("list_basis_cost"), F.col("effective_basis_cost")))


def repricing_at_current_list(priced: DataFrame, current_prices: DataFrame) -> DataFrame:
    """What each contract's SKU usage would cost at the list price in force on one day.

    ``current_prices`` holds one row per SKU with exactly one version in force (``sku_name``, ``current_price``).
    """
    cp = current_prices.select(F.col("sku_name").alias("cp_sku"), "current_price")
    rows = priced.join(cp, priced["sku_name"] == cp["cp_sku"], "inner")
    repriced_list = (F.col("dbus") * F.col("current_price")).cast("decimal(31,12)")
    repriced_row = (repriced_list * one_minus(F.col("discount_pct"))).cast("decimal(38,16)")
    g = rows.groupBy("contract_id", "sku_name").agg(
        F.sum("contract_cost_usd").alias("actual_cost"), F.sum(repriced_row).alias("repriced_cost")
    )
    return g.select(
        "contract_id",
        "sku_name",
        "actual_cost",
        "repriced_cost",
        exact_diff(F.col("repriced_cost"), F.col("actual_cost")).alias("delta"),
    )
