"""Day-by-day burn-down series over each contract's elapsed calendar.

The calendar comes from the contracts alone (``sequence``/``explode``, at most ``365 x years + 1`` rows per
contract), and daily spend is a two-phase aggregate of the priced rows. Joining the two on
``(contract_id, usage_date)`` fills idle days with 0; running and sliding sums then run as windows partitioned by
contract over these already-aggregated day rows, so a window partition holds one contract's days, never raw usage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.functions.columns import CONTRACT_COST_TYPE, month_start, ratio_pct
from spendmeter.functions.money import half_of_sum
from spendmeter.operators.contracts import (
    as_of_column,
    contract_calendar,
    elapsed_window,
    planned_spend,
    valid_contracts,
)

SERIES_ACTUAL = "Actual contract spend"
SERIES_EXPECTED = "Expected linear burn"
SERIES_BUDGET = "Contract budget"


def _zero():
    return F.lit(0).cast(CONTRACT_COST_TYPE)


def daily_cost(priced: DataFrame, as_of=None) -> DataFrame:
    """Contract cost per contract and day, NULL costs ignored, for days up to ``as_of``."""
    rows = priced if as_of is None else priced.where(F.col("usage_date") <= as_of_column(as_of))
    return rows.groupBy("contract_id", "usage_date").agg(F.sum("contract_cost_usd").alias("day_sum"))


def filled_days(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """The elapsed calendar of every valid started contract with its day's spend, 0 on idle days."""
    cal = contract_calendar(contracts, as_of)
    daily = daily_cost(priced, as_of)
    joined = cal.join(daily, ["contract_id", "usage_date"], "left")
    return joined.withColumn("daily_spend", F.coalesce(F.col("day_sum"), _zero()).cast(CONTRACT_COST_TYPE)).drop(
        "day_sum"
    )


def _running(col: str) -> F.Column:
    w = Window.partitionBy("contract_id").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(w).cast(CONTRACT_COST_TYPE)


def burn_pace(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Per contract and elapsed day: cumulative spend, planned spend, ahead of plan and over budget."""
    days = filled_days(priced, contracts, as_of).withColumn("cumulative_spend", _running("daily_spend"))
    expected = planned_spend(F.col("contract_amount_usd"), F.col("day_index"), F.col("contract_years"))
    cum = F.col("cumulative_spend").cast("double")
    return days.select(
        "contract_id",
        "usage_date",
        "cumulative_spend",
        expected.alias("expected_spend"),
        (cum > expected).alias("ahead_of_plan"),
        (cum > F.col("contract_amount_usd")).alias("over_budget"),
    )


def burn_curve(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Gap-free daily actual, planned and budget series per contract, in long form (three rows per day)."""
    days = filled_days(priced, contracts, as_of).withColumn("cumulative_spend", _running("daily_spend"))
    wide = days.select(
        "contract_id",
        "usage_date",
        F.col("cumulative_spend").cast("double").alias(SERIES_ACTUAL),
        planned_spend(F.col("contract_amount_usd"), F.col("day_index"), F.col("contract_years")).alias(
            SERIES_EXPECTED
        ),
        F.col("contract_amount_usd").cast("double").alias(SERIES_BUDGET),
    )
    return wide.unpivot(
        ["contract_id", "usage_date"], [SERIES_ACTUAL, SERIES_EXPECTED, SERIES_BUDGET], "series", "value_usd"
    )


def top_up_check(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Per valid contract, the first day spend passes the commitment and whether that is before the end."""
    pace = burn_pace(priced, contracts, as_of)
    first = pace.where("over_budget").groupBy("contract_id").agg(F.min("usage_date").alias("first_over_budget_date"))
    c = valid_contracts(contracts).select("contract_id", "contract_end")
    joined = c.join(first, "contract_id", "left")
    return joined.select(
        "contract_id",
        "first_over_budget_date",
        F.coalesce(F.col("first_over_budget_date") < F.col("contract_end"), F.lit(False)).alias("needs_top_up"),
    )


def idle_days(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Elapsed contract days without any priced row (a row with NULL cost still counts as usage)."""
    cal = contract_calendar(contracts, as_of).select("contract_id", "usage_date")
    used = priced.select("contract_id", "usage_date").distinct()
    return cal.join(used, ["contract_id", "usage_date"], "left_anti")


def rolling_7day_spend(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Trailing seven-day spend (days d-6..d; days before the start count 0) for every elapsed contract day."""
    days = filled_days(priced, contracts, as_of)
    w = Window.partitionBy("contract_id").orderBy("usage_date").rowsBetween(-6, 0)
    trailing = F.sum("daily_spend").over(w).cast(CONTRACT_COST_TYPE)
    return days.select("contract_id", "usage_date", trailing.alias("trailing_7d"))


def cumulative_spend_by_group(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Gap-free running spend per contract, product group and elapsed day; groups add up to the actual curve."""
    report_day = as_of_column(as_of)
    rows = priced.where(F.col("usage_date") <= report_day)
    per_day = rows.groupBy("contract_id", "product_group", "usage_date").agg(F.sum("contract_cost_usd").alias("day_sum"))
    groups = per_day.select(*[F.col(c).alias(c) for c in ("contract_id", "product_group")]).distinct()
    cal = contract_calendar(contracts, as_of).select("contract_id", "usage_date")
    grid = cal.join(groups, "contract_id", "inner")
    joined = grid.alias("g").join(
        per_day.alias("p"),
        (F.col("g.contract_id") == F.col("p.contract_id"))
        & F.col("g.product_group").eqNullSafe(F.col("p.product_group"))
        & (F.col("g.usage_date") == F.col("p.usage_date")),
        "left",
    ).select(
        F.col("g.contract_id"),
        F.col("g.product_group"),
        F.col("g.usage_date"),
        F.coalesce(F.col("p.day_sum"), _zero()).alias("d"),
    )
    w = (
        Window.partitionBy("contract_id", "product_group")
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.select(
        "contract_id", "product_group", "usage_date", F.sum("d").over(w).cast(CONTRACT_COST_TYPE).alias("cumulative_spend")
    )


SMOOTHED_SCHEMA = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("daily_spend", T.DoubleType()),
        T.StructField("smoothed", T.DoubleType()),
    ]
)


def _smooth_group(alpha: float):
    def run(pdf):
        pdf = pdf.sort_values("usage_date")
        pdf = pdf.assign(smoothed=pdf["daily_spend"].ewm(alpha=alpha, adjust=False).mean())
        return pdf[["contract_id", "usage_date", "daily_spend", "smoothed"]]

    return run


def smoothed_daily_spend(priced: DataFrame, contracts: DataFrame, as_of=None, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed daily spend: ``s = x`` on the first day, then ``alpha x + (1 - alpha) s_prev``.

    The recurrence is sequential in time, so it runs per contract with ``applyInPandas``; each group is one
    contract's elapsed calendar (at most ``365 x years + 1`` rows), however much usage the contract has.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    days = filled_days(priced, contracts, as_of).select(
        "contract_id", "usage_date", F.col("daily_spend").cast("double").alias("daily_spend")
    )
    return days.groupBy("contract_id").applyInPandas(_smooth_group(float(alpha)), SMOOTHED_SCHEMA)


def pace_crossings(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Days where actual spend crosses the straight-line plan: 'ahead' when it turns ahead, 'behind' otherwise."""
    pace = burn_pace(priced, contracts, as_of)
    w = Window.partitionBy("contract_id").orderBy("usage_date")
    prev = F.lag("ahead_of_plan").over(w)
    flagged = pace.withColumn("prev_ahead", prev)
    return flagged.where(F.col("prev_ahead").isNotNull() & (F.col("prev_ahead") != F.col("ahead_of_plan"))).select(
        "contract_id",
        "usage_date",
        F.when(F.col("ahead_of_plan"), F.lit("ahead")).otherwise(F.lit("behind")).alias("direction"),
    )


def _spend_through_last_day(priced: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """Elapsed contracts with ``spent`` = their cost on days up to ``last_day`` (0 when none)."""
    e = elapsed_window(contracts, as_of)
    terms = e.select(F.col("contract_id").alias("cid"), F.col("last_day").alias("cut"))
    rows = priced.join(terms, priced["contract_id"] == terms["cid"], "inner").where(F.col("usage_date") <= F.col("cut"))
    sums = rows.groupBy("contract_id").agg(F.sum("contract_cost_usd").alias("spent_sum"))
    return e.join(sums, "contract_id", "left").withColumn(
        "spent", F.coalesce(F.col("spent_sum"), _zero()).cast(CONTRACT_COST_TYPE)
    )


# Projections past the last representable calendar date are reported as NULL (no exhaustion in sight).
LAST_REPRESENTABLE_DATE = "9999-12-31"


def exhaustion_forecast_run_rate(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Projected date the committed amount runs out at the average daily spend so far."""
    s = _spend_through_last_day(priced, contracts, as_of)
    elapsed_days = F.datediff("last_day", "contract_start") + F.lit(1)
    daily_rate = F.col("spent").cast("double") / elapsed_days.cast("double")
    remaining = F.col("contract_amount_usd") - F.col("spent").cast("double")
    days_left = F.ceil(remaining / daily_rate)
    exhaustion = (
        F.when(remaining <= 0, F.col("last_day"))
        .when(
            (daily_rate > 0) & (days_left <= F.datediff(F.to_date(F.lit(LAST_REPRESENTABLE_DATE)), F.col("last_day"))),
            F.date_add("last_day", days_left.cast("int")),
        )
    )
    out = s.select(
        "contract_id", "contract_end", "spent", daily_rate.alias("daily_rate"), exhaustion.alias("exhaustion_date")
    )
    return out.select(
        "contract_id",
        "spent",
        "daily_rate",
        "exhaustion_date",
        F.coalesce(F.col("exhaustion_date") < F.col("contract_end"), F.lit(False)).alias("before_end"),
    )


def spend_anomaly_days(
    priced: DataFrame, contracts: DataFrame, as_of=None, lookback: int = 28, factor: int = 3
) -> DataFrame:
    """Days (from day ``lookback`` on) whose spend exceeds ``factor`` x the median of the previous ``lookback`` days.

    The median is exact: the two middle values of the sorted window, averaged in decimal.
    """
    days = filled_days(priced, contracts, as_of)
    w = Window.partitionBy("contract_id").orderBy("usage_date").rowsBetween(-lookback, -1)
    window_sorted = F.array_sort(F.collect_list("daily_spend").over(w))
    lo = lookback // 2
    if lookback % 2 == 0:
        median = half_of_sum(F.try_element_at(window_sorted, F.lit(lo)), F.try_element_at(window_sorted, F.lit(lo + 1)))
    else:
        median = F.try_element_at(window_sorted, F.lit(lo + 1)).cast(CONTRACT_COST_TYPE)
    with_median = days.withColumn("baseline_median", median)
    scored = with_median.where(F.col("day_index") >= lookback)
    return scored.where(
        (F.col("baseline_median") > 0)
        & (F.col("daily_spend") > F.col("baseline_median") * F.lit(factor).cast("decimal(2,0)"))
    ).select("contract_id", "usage_date", "daily_spend", "baseline_median")


def portfolio_summary(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Counts of started contracts over budget, ahead of plan, or on or behind plan on their last elapsed day."""
    s = _spend_through_last_day(priced, contracts, as_of)
    day_index = F.datediff("last_day", "contract_start")
    expected = planned_spend(F.col("contract_amount_usd"), day_index, F.col("contract_years"))
    spent = F.col("spent").cast("double")
    status = (
        F.when(spent > F.col("contract_amount_usd"), F.lit("over_budget"))
        .when(spent > expected, F.lit("ahead"))
        .otherwise(F.lit("on_or_behind"))
    )
    return s.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("contract_amount_usd").alias("committed_usd"),
        F.sum("spent").cast(CONTRACT_COST_TYPE).alias("spent_usd"),
    )


def monthly_kpi_snapshots(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Month-end spend to date and percent consumed for every started contract, up to its last elapsed day."""
    e = elapsed_window(contracts, as_of)
    first_month = month_start("contract_start")
    month_count = F.months_between(month_start("last_day"), first_month).cast("int")
    months = e.select(
        "contract_id",
        "contract_amount_usd",
        "last_day",
        F.explode(F.transform(F.sequence(F.lit(0), month_count), lambda i: F.add_months(first_month, i))).alias("month"),
    )
    terms = e.select(F.col("contract_id").alias("cid"), F.col("last_day").alias("cut"))
    rows = priced.join(terms, priced["contract_id"] == terms["cid"], "inner").where(F.col("usage_date") <= F.col("cut"))
    per_month = rows.groupBy("contract_id", month_start("usage_date").alias("month")).agg(
        F.sum("contract_cost_usd").alias("m_sum")
    )
    joined = months.join(per_month, ["contract_id", "month"], "left")
    w = Window.partitionBy("contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.sum(F.coalesce(F.col("m_sum"), _zero())).over(w).cast(CONTRACT_COST_TYPE)
    snap = joined.select(
        "contract_id",
        F.least(F.last_day("month"), F.col("last_day")).alias("snapshot_date"),
        spent.alias("spent_to_date_usd"),
        "contract_amount_usd",
    )
    return snap.select(
        "contract_id",
        "snapshot_date",
        "spent_to_date_usd",
        ratio_pct("spent_to_date_usd", "contract_amount_usd").alias("pct_consumed"),
    )


def _trend(n: Column, x: Column, y: Column, xy: Column, xx: Column) -> tuple[Column, Column]:
    """Slope and intercept of the least-squares line through ``n`` points, from their sums; flat through one point."""
    spread = n * xx - x * x
    slope = F.when(spread != 0, (n * xy - x * y) / spread).otherwise(F.lit(0.0))
    return slope, (y - slope * x) / n


def _on_trend(slope: Column, intercept: Column, day_index: Column) -> Column:
    """The line's value on a day; a forecast is never negative."""
    return F.greatest(intercept + slope * day_index.cast("double"), F.lit(0.0))


def spend_forecast(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Forecast each started contract's daily spend from the day after ``as_of`` to its end.

    The trend is an ordinary least-squares line of daily spend (idle days as 0) against the day index over the
    elapsed calendar, fitted from five sums per contract (two-phase aggregation, no data brought together). Each
    remaining day gets the line's value, floored at 0; ``projected_cumulative_usd`` adds them to the spend so far and
    ``projected_over_budget`` marks the days it exceeds the commitment.
    """
    days = filled_days(priced, contracts, as_of)
    x = F.col("day_index").cast("double")
    y = F.col("daily_spend").cast("double")
    sums = days.groupBy("contract_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
        F.sum("daily_spend").alias("spent"),
    )
    slope, intercept = _trend(*map(F.col, ("n", "sx", "sy", "sxy", "sxx")))
    fit = sums.select("contract_id", "spent", slope.alias("slope"), intercept.alias("intercept"))
    e = elapsed_window(contracts, as_of).where(F.col("last_day") < F.col("contract_end"))
    ahead = e.select(
        "contract_id",
        "contract_start",
        "contract_amount_usd",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.datediff("contract_end", "last_day")), lambda i: F.date_add("last_day", i)
            )
        ).alias("usage_date"),
    )
    joined = ahead.join(fit, "contract_id", "inner")
    day_index = F.datediff("usage_date", "contract_start")
    w = Window.partitionBy("contract_id").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
    projected = joined.withColumn(
        "forecast_spend_usd", _on_trend(F.col("slope"), F.col("intercept"), day_index)
    ).withColumn("projected_cumulative_usd", F.col("spent").cast("double") + F.sum("forecast_spend_usd").over(w))
    return projected.select(
        "contract_id",
        "usage_date",
        day_index.cast("int").alias("day_index"),
        "forecast_spend_usd",
        "projected_cumulative_usd",
        (F.col("projected_cumulative_usd") > F.col("contract_amount_usd")).alias("projected_over_budget"),
    )


def contract_forecast_top_up(priced: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """Per started contract, when its commitment runs out and what must be added for it to last to the end.

    Spend so far and the trend forecast make one curve from the first to the last day. ``top_up_usd`` is how far it ever
    rises above the commitment, which can be before the end if credits follow.
    """
    past = burn_pace(priced, contracts, as_of).select("contract_id", "usage_date", F.col("cumulative_spend").cast("double").alias("usd"))
    ahead = spend_forecast(priced, contracts, as_of).select("contract_id", "usage_date", F.col("projected_cumulative_usd").alias("usd"))
    terms = valid_contracts(contracts).select("contract_id", "contract_amount_usd")
    amount = F.col("contract_amount_usd")
    found = past.unionByName(ahead).join(terms, "contract_id").groupBy("contract_id", "contract_amount_usd").agg(
        F.min(F.when(F.col("usd") > amount, F.col("usage_date"))).alias("exhaustion_date"),
        F.max_by("usd", "usage_date").alias("projected_total_usd"),
        F.max("usd").alias("highest"),
    )
    top_up = F.greatest(F.round(F.col("highest") - amount, 2), F.lit(0.0))
    return found.select("contract_id", "exhaustion_date", "projected_total_usd", top_up.alias("top_up_usd"))


def forecast_backtest(priced: DataFrame, contracts: DataFrame, as_of=None, horizon: int = 30) -> DataFrame:
    """The forecasts that each past month end would have given for the next ``horizon`` days, and what was then spent.

    ``trend_usd`` is what ``spend_forecast`` and ``run_rate_usd`` what ``exhaustion_forecast_run_rate`` make of the days
    up to the cutoff. All sums that they need run along each contract's calendar once, so every cutoff is a row of one
    window and no forecast is run again.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    x, y = F.col("day_index").cast("double"), F.col("daily_spend").cast("double")
    order = Window.partitionBy("contract_id").orderBy("usage_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    sums = filled_days(priced, contracts, as_of).select(
        "contract_id",
        "usage_date",
        "day_index",
        F.sum("daily_spend").over(order.rowsBetween(1, horizon)).cast(CONTRACT_COST_TYPE).alias("actual_usd"),
        F.lead("usage_date", horizon).over(order).alias("last_forecast_day"),
        *[F.sum(v).over(so_far).alias(name) for name, v in (("n", F.lit(1.0)), ("sx", x), ("sy", y), ("sxy", x * y), ("sxx", x * x))],
        F.sum("daily_spend").over(so_far).alias("spent"),
    )
    cutoffs = sums.where((F.col("usage_date") == F.last_day("usage_date")) & F.col("last_forecast_day").isNotNull())
    slope, intercept = _trend(*map(F.col, ("n", "sx", "sy", "sxy", "sxx")))
    fitted = cutoffs.withColumn("slope", slope).withColumn("intercept", intercept)
    trend = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        F.lit(0.0),
        lambda total, i: total + _on_trend(F.col("slope"), F.col("intercept"), F.col("day_index") + i),
    )
    return fitted.select(
        "contract_id",
        F.col("usage_date").alias("cutoff_date"),
        "actual_usd",
        trend.alias("trend_usd"),
        (F.lit(float(horizon)) * (F.col("spent").cast("double") / F.col("n"))).alias("run_rate_usd"),
    )
