"""Ready-to-run reports: each function reads the billing tables from one folder and returns the report.

``tables_dir`` holds ``usage_records``, ``list_prices``, ``contracts``, ``discount_rates`` and
``sku_discount_rates`` as Parquet. Reports that take a report date (``as_of``, ``known_on``, ``on_date``) use the
latest usage date in the data when it is not given, so a rerun over the same tables gives the same rows; pass a date
to report as of another day. Every function only builds a lazy plan, except for resolving that default date (one
small aggregate over ``usage_date``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.operators import audits, contracts as contract_ops, pricing
from spendmeter.plans import approx, curve, drawdown, reports
from spendmeter.plans.incremental import first_billed_copies
from spendmeter.sources.tables import BillingTables, load_billing_tables, read_table, table_path


def _tables(spark: SparkSession, tables_dir: str, sku: bool = False) -> BillingTables:
    return load_billing_tables(spark, tables_dir, with_sku_discounts=sku)


def _one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), name)


def latest_usage_date(usage: DataFrame) -> dt.date | None:
    """The last usage date in the data: the default report date."""
    return usage.agg(F.max("usage_date")).first()[0]


def _date(value, usage: DataFrame) -> dt.date:
    if value is None:
        value = latest_usage_date(usage)
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return value


def _priced(t: BillingTables, keep=()) -> DataFrame:
    return pricing.priced_usage(t.usage, t.prices, t.contracts, t.discounts, keep=keep)


# Pricing ---------------------------------------------------------------------------------------------------------


def priced_usage(spark: SparkSession, tables_dir: str, unit: str = "DBU") -> DataFrame:
    """Every in-contract usage row priced at list price and at the negotiated product-group discount."""
    t = _tables(spark, tables_dir)
    return pricing.priced_usage(t.usage, t.prices, t.contracts, t.discounts, unit)


def priced_usage_sku_discount(spark: SparkSession, tables_dir: str, unit: str = "DBU") -> DataFrame:
    """Pricing with the negotiated discount looked up by SKU instead of product group."""
    t = _tables(spark, tables_dir, sku=True)
    return pricing.priced_usage(t.usage, t.prices, t.contracts, t.sku_discounts, unit, discount_key="sku_name")


def priced_usage_effective_price(spark: SparkSession, tables_dir: str, unit: str = "DBU") -> DataFrame:
    """Pricing at the promotion-resolved effective list price (no fallback to the published price)."""
    t = _tables(spark, tables_dir)
    return pricing.priced_usage(t.usage, t.prices, t.contracts, t.discounts, unit, price_field=pricing.EFFECTIVE_PRICE)


def priced_usage_deduplicated(spark: SparkSession, tables_dir: str, unit: str = "DBU") -> DataFrame:
    """Pricing with repeated deliveries of a usage record counted once."""
    t = _tables(spark, tables_dir)
    return pricing.priced_usage_deduplicated(t.usage, t.prices, t.contracts, t.discounts, unit)


def in_window_usage(spark: SparkSession, tables_dir: str, unit: str = "DBU") -> DataFrame:
    """Usage rows in the billed unit inside a valid contract window, before pricing."""
    t = _tables(spark, tables_dir)
    return pricing.in_window_usage(t.usage, t.contracts, unit)


def effective_price_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage row with each price version in force on its usage date."""
    t = _tables(spark, tables_dir)
    return pricing.effective_price_match(t.usage, t.prices)


def discount_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which negotiated discount applies per contract and product group seen in its usage."""
    t = _tables(spark, tables_dir)
    return audits.discount_lookup(t.usage, t.contracts, t.discounts)


# Contracts -------------------------------------------------------------------------------------------------------


def contract_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End date and window length of every valid contract."""
    return contract_ops.contract_windows(_one(spark, tables_dir, "contracts"))


def contract_calendar(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every elapsed day of each valid contract up to the report date."""
    t = _tables(spark, tables_dir)
    return contract_ops.contract_calendar(t.contracts, _date(as_of, t.usage)).select(
        "contract_id", "usage_date", "day_index"
    )


def expected_burn_plan(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Straight-line planned spend and budget ceiling per elapsed contract day."""
    t = _tables(spark, tables_dir)
    return contract_ops.expected_burn_plan(t.contracts, _date(as_of, t.usage))


def contract_renewal_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one account's valid contracts whose windows overlap."""
    return contract_ops.contract_renewal_overlaps(_one(spark, tables_dir, "contracts"))


# Dashboard reports -----------------------------------------------------------------------------------------------


def contract_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per valid contract."""
    t = _tables(spark, tables_dir)
    return reports.contract_kpis(_priced(t), t.contracts)


def burn_curve(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily actual, planned and budget series per contract, in long form."""
    t = _tables(spark, tables_dir)
    return curve.burn_curve(_priced(t), t.contracts, _date(as_of, t.usage))


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and quantity per contract, month and product group."""
    return reports.monthly_spend(_priced(_tables(spark, tables_dir)))


def product_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per product group with mean discount and share of the contract total."""
    return reports.product_spend(_priced(_tables(spark, tables_dir)))


def sku_detail(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The costliest (product group, SKU) pairs of each contract."""
    return reports.sku_detail(_priced(_tables(spark, tables_dir)), limit)


# Burn pace and curves --------------------------------------------------------------------------------------------


def burn_pace(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cumulative spend against plan and budget per contract day."""
    t = _tables(spark, tables_dir)
    return curve.burn_pace(_priced(t), t.contracts, _date(as_of, t.usage))


def top_up_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """First day over budget per contract and whether a top-up is needed before the end."""
    t = _tables(spark, tables_dir)
    return curve.top_up_check(_priced(t), t.contracts, _date(as_of, t.usage))


def idle_days(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Elapsed contract days without priced usage."""
    t = _tables(spark, tables_dir)
    return curve.idle_days(_priced(t), t.contracts, _date(as_of, t.usage))


def rolling_7day_spend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Trailing seven-day spend per elapsed contract day."""
    t = _tables(spark, tables_dir)
    return curve.rolling_7day_spend(_priced(t), t.contracts, _date(as_of, t.usage))


def cumulative_spend_by_group(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Running spend per product group and elapsed day."""
    t = _tables(spark, tables_dir)
    return curve.cumulative_spend_by_group(_priced(t), t.contracts, _date(as_of, t.usage))


def smoothed_daily_spend(spark: SparkSession, tables_dir: str, as_of=None, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed daily spend per contract."""
    t = _tables(spark, tables_dir)
    return curve.smoothed_daily_spend(_priced(t), t.contracts, _date(as_of, t.usage), alpha)


def pace_crossings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Days where actual spend crosses the plan."""
    t = _tables(spark, tables_dir)
    return curve.pace_crossings(_priced(t), t.contracts, _date(as_of, t.usage))


def exhaustion_forecast_run_rate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projected exhaustion date per contract at its average daily spend."""
    t = _tables(spark, tables_dir)
    return curve.exhaustion_forecast_run_rate(_priced(t), t.contracts, _date(as_of, t.usage))


def spend_anomaly_days(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Contract days whose spend jumps far above the recent median day."""
    t = _tables(spark, tables_dir)
    return curve.spend_anomaly_days(_priced(t), t.contracts, _date(as_of, t.usage))


def portfolio_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Contracts over budget, ahead of plan or on or behind plan."""
    t = _tables(spark, tables_dir)
    return curve.portfolio_summary(_priced(t), t.contracts, _date(as_of, t.usage))


def monthly_kpi_snapshots(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end spend to date and percent consumed per contract."""
    t = _tables(spark, tables_dir)
    return curve.monthly_kpi_snapshots(_priced(t), t.contracts, _date(as_of, t.usage))


def spend_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Trend forecast of each contract's daily and cumulative spend to its end."""
    t = _tables(spark, tables_dir)
    return curve.spend_forecast(_priced(t), t.contracts, _date(as_of, t.usage))


def contract_forecast_top_up(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """When each contract's commitment runs out by the trend, and the top-up that makes it last."""
    t = _tables(spark, tables_dir)
    return curve.contract_forecast_top_up(_priced(t), t.contracts, _date(as_of, t.usage))


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 30) -> DataFrame:
    """Trend and run-rate forecasts of every past month end against what was then spent."""
    t = _tables(spark, tables_dir)
    return curve.forecast_backtest(_priced(t), t.contracts, _date(as_of, t.usage), horizon)


def commitment_drawdown(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """What each contract has left when an account's spend is drawn from its contracts in turn."""
    t = _tables(spark, tables_dir)
    priced = pricing.priced_usage_of_accounts(t.usage, t.prices, t.contracts, t.discounts)
    return drawdown.commitment_drawdown(priced, t.contracts, _date(as_of, t.usage))


def daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract and list spend and quantity per contract and usage day."""
    return reports.daily_spend(_priced(_tables(spark, tables_dir)))


# Breakdowns ------------------------------------------------------------------------------------------------------


def spend_by_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per contract and workspace."""
    return reports.spend_by_workspace(_priced(_tables(spark, tables_dir), keep=("workspace_id",)))


def workspace_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workspaces ranked by spend within each contract."""
    return reports.workspace_ranking(_priced(_tables(spark, tables_dir), keep=("workspace_id",)))


def spend_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per custom tag key and value."""
    return reports.spend_by_tag(_priced(_tables(spark, tables_dir), keep=("custom_tags",)))


def tag_coverage(spark: SparkSession, tables_dir: str, tag_key: str = "cost_center") -> DataFrame:
    """Share of each contract's spend carrying a tag key."""
    t = _tables(spark, tables_dir)
    return reports.tag_coverage(_priced(t, keep=("custom_tags",)), t.contracts, tag_key)


def chargeback_statement(spark: SparkSession, tables_dir: str, tag_key: str = "cost_center") -> DataFrame:
    """Each contract's monthly spend charged to cost centres, with untagged spend shared out among them."""
    return reports.chargeback_statement(_priced(_tables(spark, tables_dir), keep=("workspace_id", "custom_tags")), tag_key)


def spend_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, quantity and run count per scheduled job."""
    return reports.spend_by_job(_priced(_tables(spark, tables_dir), keep=("usage_metadata",)))


def spend_by_compute_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per cluster, warehouse or serving endpoint."""
    return reports.spend_by_compute_resource(_priced(_tables(spark, tables_dir), keep=("usage_metadata",)))


def spend_by_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per principal the work ran as."""
    return reports.spend_by_principal(_priced(_tables(spark, tables_dir), keep=("identity_metadata",)))


def spend_by_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract and list spend per cloud and month."""
    return reports.spend_by_cloud(_priced(_tables(spark, tables_dir), keep=("cloud",)))


def spend_by_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend split by record type."""
    return reports.spend_by_record_type(_priced(_tables(spark, tables_dir), keep=("record_type",)))


def top_skus_per_group(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The costliest SKUs within each contract and product group."""
    return reports.top_skus_per_group(_priced(_tables(spark, tables_dir)), k)


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per product group with the change from the previous month."""
    return reports.month_over_month_growth(_priced(_tables(spark, tables_dir)))


def monthly_close(spark: SparkSession, tables_dir: str, known_on=None, close_days: int = 5) -> DataFrame:
    """Spend per accounting month as landed by a date, with late usage carried into a later month."""
    t = _tables(spark, tables_dir)
    landed = first_billed_copies(t.usage.where(F.col("ingestion_date") <= F.lit(_date(known_on, t.usage))), t.contracts)
    return reports.monthly_close(
        pricing.priced_usage(landed, t.prices, t.contracts, t.discounts, keep=("ingestion_date",)), close_days
    )


def spend_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's monthly change in spend, split into quantity, price and newly used SKUs."""
    return reports.spend_change_drivers(_priced(_tables(spark, tables_dir)))


def contract_year_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per 365-day contract year against the expected annual burn."""
    t = _tables(spark, tables_dir)
    return reports.contract_year_spend(_priced(t), t.contracts)


def cross_contract_sku_price_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price paid per unit of each SKU across contracts."""
    return reports.cross_contract_sku_price_paid(_priced(_tables(spark, tables_dir)))


def contract_burn_leaderboard(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The contracts that have consumed the largest share of their commitment."""
    t = _tables(spark, tables_dir)
    return reports.contract_burn_leaderboard(reports.contract_kpis(_priced(t), t.contracts), t.contracts, n)


def savings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly list cost, contract cost and savings."""
    return reports.savings_by_month(_priced(_tables(spark, tables_dir)))


def effective_discount_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend-weighted discount per product group next to the plain row average."""
    return reports.effective_discount_rate(_priced(_tables(spark, tables_dir)))


def weekday_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by ISO weekday."""
    return reports.weekday_spend_profile(_priced(_tables(spark, tables_dir)))


def hourly_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and quantity by UTC start hour."""
    return reports.hourly_usage_profile(_priced(_tables(spark, tables_dir), keep=("usage_start_time",)))


def spend_as_known_on(spark: SparkSession, tables_dir: str, known_on=None) -> DataFrame:
    """Spend known by a landing date against the spend known now."""
    t = _tables(spark, tables_dir)
    return reports.spend_as_known_on(_priced(t, keep=("ingestion_date",)), t.contracts, _date(known_on, t.usage))


def discount_basis_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend with product-group discounts against SKU discounts, per contract."""
    t = _tables(spark, tables_dir, sku=True)
    list_costs = pricing.list_cost_per_sku(t.usage, t.prices, t.contracts)
    return reports.discount_basis_comparison(list_costs, t.discounts, t.sku_discounts, t.contracts)


def account_spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per account and month with each usage record counted once, to reconcile the reports with the bill."""
    t = _tables(spark, tables_dir)
    return reports.account_spend_rollup(pricing.priced_usage_of_accounts(t.usage, t.prices, t.contracts, t.discounts))


def promo_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost at published list price against cost at the promotion-resolved price, per contract and SKU."""
    t = _tables(spark, tables_dir)
    return reports.promo_price_spread(pricing.priced_usage_both_prices(t.usage, t.prices, t.contracts, t.discounts))


def repricing_at_current_list(spark: SparkSession, tables_dir: str, on_date=None) -> DataFrame:
    """Each contract's SKU usage repriced at the list price in force on one day."""
    t = _tables(spark, tables_dir)
    current = audits.current_price_per_sku(t.prices, _date(on_date, t.usage))
    return reports.repricing_at_current_list(_priced(t), current)


# Estimates -------------------------------------------------------------------------------------------------------


def approx_distinct_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct workspaces per contract and month."""
    return approx.approx_distinct_workspaces(_priced(_tables(spark, tables_dir), keep=("workspace_id",)))


def approx_daily_active_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct principals per contract and day."""
    return approx.approx_daily_active_principals(_priced(_tables(spark, tables_dir), keep=("identity_metadata",)))


def approx_row_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-row cost quantiles per contract and product group."""
    return approx.approx_row_cost_quantiles(_priced(_tables(spark, tables_dir)))


def approx_top_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs carrying a large share of each contract's job spend."""
    return approx.top_jobs(_priced(_tables(spark, tables_dir), keep=("usage_metadata",)))


def sku_quantity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows above an approximate 99.9th percentile of their SKU."""
    return approx.sku_quantity_outliers(_one(spark, tables_dir, "usage_records"))


# Audits ----------------------------------------------------------------------------------------------------------


def unpriced_usage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-contract usage dropped by pricing for lack of a price in force."""
    t = _tables(spark, tables_dir)
    return audits.unpriced_usage_audit(t.usage, t.prices, t.contracts)


def duplicate_price_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU-days with more than one price version in force."""
    t = _tables(spark, tables_dir)
    return audits.duplicate_price_matches(t.usage, t.prices)


def overlapping_price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one SKU's price versions whose validity days intersect."""
    return audits.overlapping_price_versions(_one(spark, tables_dir, "list_prices"))


def price_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed, empty, unpriced or repeated price rows."""
    return audits.price_table_validation(_one(spark, tables_dir, "list_prices"))


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list price change per SKU."""
    return audits.price_change_log(_one(spark, tables_dir, "list_prices"))


def price_as_of_snapshot(spark: SparkSession, tables_dir: str, on_date=None) -> DataFrame:
    """The price list as it stood on one day."""
    prices = _one(spark, tables_dir, "list_prices")
    usage = _one(spark, tables_dir, "usage_records")
    return pricing.price_as_of_snapshot(prices, _date(on_date, usage))


def duplicate_discount_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount keys listed more than once per contract."""
    return audits.duplicate_discount_keys(
        _one(spark, tables_dir, "discount_rates"), _one(spark, tables_dir, "sku_discount_rates")
    )


def unmatched_discount_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-group discounts that never match the contract's usage."""
    t = _tables(spark, tables_dir)
    return audits.unmatched_discount_keys(t.usage, t.contracts, t.discounts)


def sku_name_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage SKU names that miss the price list only by case or white space."""
    t = _tables(spark, tables_dir)
    return audits.sku_name_near_misses(t.usage, t.prices)


def repeated_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records delivered more than once and whether the copies agree."""
    return audits.repeated_delivery_report(_one(spark, tables_dir, "usage_records"))


def uncovered_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage no valid contract covers, per account and month."""
    t = _tables(spark, tables_dir)
    return audits.uncovered_usage(t.usage, t.contracts)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-contract usage by landing-delay bucket."""
    t = _tables(spark, tables_dir)
    return audits.late_arrival_report(t.usage, t.contracts)


def unit_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-window usage per unit."""
    t = _tables(spark, tables_dir)
    return audits.unit_usage_summary(t.usage, t.contracts)
