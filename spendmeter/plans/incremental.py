"""Incremental maintenance of the usage table, the deduplicated priced ledger and daily spend.

Usage lands in daily batches (one ``ingestion_date`` each). These jobs remember, in a committed progress marker,
the last batch they applied and on the next run process only later batches, and what a changed contract, price or
discount touches, yet always end where a full recompute would. Each step writes its output under a new name and commits the marker only afterwards, so a job stopped at
any point redoes at most its last step, and redoing a step overwrites what the interrupted attempt wrote.

Several pending batches are applied in one step: replacing rows batch by batch in landing order is the same as
keeping, per key, the row of the latest batch, which is one aggregation instead of a loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.operators import pricing
from spendmeter.operators.contracts import valid_contracts
from spendmeter.sources.schemas import USAGE_RECORDS
from spendmeter.sources.storage import join_path, job_dir, read_if_present, read_marker, write_marker, write_table
from spendmeter.sources.tables import load_billing_tables, read_table, table_path


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _latest_ingestion(usage: DataFrame) -> dt.date | None:
    return usage.agg(F.max("ingestion_date")).first()[0]


def touched_days(rows: DataFrame) -> list[dt.date]:
    """The distinct usage dates among ``rows``: at most one per calendar day, so safe to bring to the Spark driver and
    use as a filter that Parquet pushes down to skip row groups of tables sorted by ``usage_date``."""
    return sorted(r[0] for r in rows.select("usage_date").distinct().collect())


def on_days(df: DataFrame, days: list[dt.date]) -> DataFrame:
    return df.where(F.col("usage_date").isin(days)) if days else df.limit(0)


def _pending(usage: DataFrame, after: dt.date | None, through: dt.date) -> DataFrame:
    cond = F.col("ingestion_date") <= F.lit(through)
    if after is not None:
        cond = cond & (F.col("ingestion_date") > F.lit(after))
    return usage.where(cond)


# Usage table ------------------------------------------------------------------------------------------------------


def _same_record(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``record_id``, which counts a missing id as one id, as an aggregation does."""
    ids = right.select(F.col("record_id").alias("other_id"))
    return left.join(ids, F.col("record_id").eqNullSafe(F.col("other_id")), how)


def _month_of(usage_date: str) -> Column:
    return F.coalesce(F.date_format(usage_date, "yyyy-MM"), F.lit("none")).alias("month")


class MergedUsage:
    """The usage table under ``table_dir``, kept in one part per month of usage.

    A merge writes only the months that it changes, as ``parts/merge=N/month=M``. The progress marker says which merge has
    the current part of each month, so a table is read by the paths of its parts and older ones are never listed.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.parts_dir = join_path(table_dir, "parts")
        self.incoming_dir = join_path(table_dir, "incoming")
        self.progress = join_path(table_dir, "_merges")
        self.marker = read_marker(spark, self.progress) or {"through": None, "months": {}, "sequence": -1}
        self.through = _as_date(self.marker["through"])
        self.months: dict[str, int] = self.marker["months"]

    def rows(self, months: set[str] | None = None) -> DataFrame:
        """The table, or its rows of some ``months`` of usage."""
        paths = [join_path(self.parts_dir, f"merge={n}", f"month={m}") for m, n in self.months.items() if months is None or m in months]
        return self.spark.read.schema(USAGE_RECORDS).parquet(*paths) if paths else self.spark.createDataFrame([], USAGE_RECORDS)

    def merge(self, batch: DataFrame, through: dt.date) -> None:
        """Put the rows of ``batch``, one per ``record_id``, in place of those that the table has with these ids."""
        merge = self.marker["sequence"] + 1
        merged, touched = batch.select(*USAGE_RECORDS.names), set()
        if self.months:
            incoming_path = join_path(self.incoming_dir, f"merge={merge}")
            write_table(merged, incoming_path)
            incoming = self.spark.read.schema(USAGE_RECORDS).parquet(incoming_path)
            own = _months(incoming)
            # A correction may move a record to another month; of the months that get no rows only the ids are read.
            touched = own | _months(_same_record(self.rows(self.months.keys() - own), incoming, "left_semi"))
            merged = _same_record(self.rows(touched), incoming, "left_anti").unionByName(incoming)
        part = join_path(self.parts_dir, f"merge={merge}")
        write_table(merged.withColumn("month", _month_of("usage_date")).hint("rebalance", "month"), part, partition_by=("month",))
        # A month whose last record has moved away has no part any more.
        written = _months(self.spark.read.schema(USAGE_RECORDS).parquet(part))
        months = {m: n for m, n in self.months.items() if m not in touched} | dict.fromkeys(sorted(written), merge)
        state = {"through": through.isoformat(), "months": months}
        write_marker(self.spark, self.progress, state, merge)
        self.marker, self.through, self.months = dict(state, sequence=merge), through, months


def _months(rows: DataFrame) -> set[str]:
    """The months of usage among ``rows``: a few per year, so safe to bring to the Spark driver."""
    return {r[0] for r in rows.select(_month_of("usage_date")).distinct().collect()}


def merge_usage_batches(
    spark: SparkSession, usage: DataFrame, table_dir: str, through: dt.date | str | None = None
) -> DataFrame:
    """Upsert the ingestion-day batches after the last merged one, up to ``through``, into the usage table.

    Within the pending batches the row of the latest batch wins for each ``record_id`` (a two-phase ``max_by``
    aggregation); rows already in the table with those ids are replaced, the others kept. Months of usage that no pending
    row belongs to, before or after, stay as they are. Returns the table.
    """
    table = MergedUsage(spark, table_dir)
    through = _as_date(through) or _latest_ingestion(usage)
    if through is not None and (table.through is None or through > table.through):
        batch = _pending(usage, table.through, through).select(*USAGE_RECORDS.names)
        latest = batch.groupBy("record_id").agg(F.max_by(F.struct(*batch.columns), F.col("ingestion_date")).alias("r"))
        table.merge(latest.select("r.*"), through)
    return table.rows()


def usage_upsert_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None, through=None) -> DataFrame:
    """Merge the landed usage batches into the usage table by ``record_id`` and return the table."""
    out = output_dir or job_dir(spark, "usage_upsert_merge", tables_dir)
    usage = read_table(spark, table_path(tables_dir, "usage_records"), "usage_records")
    return merge_usage_batches(spark, usage, out, through)


# Deduplicated priced ledger ---------------------------------------------------------------------------------------


def first_copies(usage: DataFrame) -> DataFrame:
    """One row per ``record_id``: the copy that landed first (copies differ at most in ``ingestion_date``).

    A two-phase ``min_by`` aggregation, so even a record delivered a huge number of times is collapsed map-side
    before the shuffle.
    """
    cols = usage.columns
    return (
        usage.groupBy("record_id")
        .agg(F.min_by(F.struct(*cols), F.col("ingestion_date")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def first_billed_copies(usage: DataFrame, contracts: DataFrame, unit: str = pricing.DEFAULT_UNIT) -> DataFrame:
    """``first_copies`` of the usage that contracts cover, with no more columns than pricing reads: tags and metadata
    are most of a usage row and would be sorted and shuffled with it."""
    return first_copies(pricing.covered_usage(usage, contracts, unit).select(*pricing.USAGE_COLUMNS))


class LedgerState:
    """The refreshed ledger under ``ledger_dir``: numbered refreshes, committed by a progress marker.

    Each refresh has its priced rows, the price, contract and discount terms it used, and the accounts and SKUs whose
    terms had changed by then. Rows that earlier refreshes hold for those no longer count: the refresh has all usage of
    these accounts and SKUs again.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str):
        self.spark = spark
        self.rows_dir = join_path(ledger_dir, "priced")
        self.terms_dir = join_path(ledger_dir, "terms")
        self.changed_dir = join_path(ledger_dir, "changed")
        self.progress = join_path(ledger_dir, "_refreshes")
        self.marker = read_marker(spark, self.progress)

    @property
    def through(self) -> dt.date | None:
        return _as_date(self.marker["through"]) if self.marker else None

    @property
    def next_sequence(self) -> int:
        return (self.marker["sequence"] + 1) if self.marker else 0

    def terms(self, name: str) -> DataFrame:
        """One kind of terms as of the last refresh."""
        return self.spark.read.parquet(join_path(self.terms_dir, f"refresh={self.next_sequence - 1}", name))

    def committed(self, also: int = 0) -> DataFrame | None:
        """All ledger rows that count (with ``ingestion_date``, ``account_id`` and ``refresh``) after the committed
        refreshes and ``also`` so many written after them, or None without any.

        Changed accounts and SKUs are few beside the ledger, so Spark broadcasts them and the ledger is not shuffled.
        """
        end = self.next_sequence + also
        rows = read_if_present(self.spark, self.rows_dir) if end else None
        if rows is None:
            return None
        rows = rows.where(F.col("refresh") < end)
        changed = self.spark.read.parquet(self.changed_dir).where(F.col("refresh") < end)
        for key in ("account_id", "sku_name"):
            latest = changed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("changed")).agg(F.max("refresh").alias("again"))
            rows = rows.join(latest, (F.col(key) == F.col("changed")) & (F.col("refresh") < F.col("again")), "left_anti")
        return rows

    def replaced(self) -> DataFrame | None:
        """Committed rows that the refresh after them, written but not committed yet, does away with."""
        before = self.committed()
        if before is None:
            return None
        changed = self.spark.read.parquet(join_path(self.changed_dir, f"refresh={self.next_sequence}"))
        return _of_changed(before, changed)

    def commit(self, through: dt.date) -> None:
        seq = self.next_sequence
        state = {"through": through.isoformat()}
        write_marker(self.spark, self.progress, state, seq)
        self.marker = dict(state, sequence=seq)


def _pricing_terms(prices: DataFrame, contracts: DataFrame, discounts: DataFrame) -> dict[str, DataFrame]:
    """What pricing uses of the small tables, each with the account or SKU that a row concerns."""
    valid = valid_contracts(contracts).select("account_id", "contract_id", "contract_start", "contract_end")
    rates = discounts.select("contract_id", "product_group", "discount_pct")
    return {
        "prices": pricing.price_versions(prices).withColumnRenamed("price_sku", "sku_name"),
        "contracts": valid,
        "discounts": rates.join(valid.select("contract_id", "account_id"), "contract_id"),
    }


def _changes(terms: dict[str, DataFrame], state: LedgerState) -> DataFrame:
    """``account_id`` or ``sku_name`` of every term added, removed or altered since the last refresh."""
    found = None
    for name, now in terms.items():
        before = state.terms(name).select(now.columns)
        differing = now.exceptAll(before).unionByName(before.exceptAll(now))
        keys = differing.select(
            *[(F.col(k) if k in now.columns else F.lit(None).cast(t)).alias(k) for k, t in (("account_id", "bigint"), ("sku_name", "string"))]
        )
        found = keys if found is None else found.unionByName(keys)
    return found.distinct()


def _of_changed(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows whose account or SKU has changed terms, each once."""
    flagged = rows
    for key in ("account_id", "sku_name"):
        keys = changed.where(F.col(key).isNotNull()).select(F.col(key).alias(f"changed_{key}")).distinct()
        flagged = flagged.join(keys, F.col(key) == F.col(f"changed_{key}"), "left")
    hit = F.col("changed_account_id").isNotNull() | F.col("changed_sku_name").isNotNull()
    return flagged.where(hit).select(rows.columns)


def refresh_ledger(
    spark: SparkSession,
    usage: DataFrame,
    prices: DataFrame,
    contracts: DataFrame,
    discounts: DataFrame,
    ledger_dir: str,
    known_on: dt.date | None,
    unit: str = "DBU",
    before_commit=None,
) -> tuple[LedgerState, DataFrame | None]:
    """Bring the ledger up to usage ingested by ``known_on`` and to the current prices, contracts and discounts.

    Only usage ingested after the last refresh is priced, and older usage of those accounts and SKUs whose terms have
    changed since. Records already priced are skipped (an anti-join on ``record_id`` and ``usage_date``, which copies
    share), so a record whose copies land on different days is priced once. Ledger files are sorted by ``usage_date`` and
    the anti-join filters the ledger to the days the new usage falls on, so Parquet skips the row groups of other days.
    ``before_commit(state, added)`` runs after the new rows are written and before the marker commits them, so work
    derived from them commits together with them. Returns the state and the rows this refresh added, or None when
    neither usage nor terms are new.
    """
    state = LedgerState(spark, ledger_dir)
    last = state.through
    if known_on is None:
        return state, None
    terms = _pricing_terms(prices, contracts, discounts)
    refresh = state.next_sequence
    changed_path = join_path(state.changed_dir, f"refresh={refresh}")
    nothing = spark.createDataFrame([], "account_id bigint, sku_name string")
    write_table(nothing if last is None else _changes(terms, state), changed_path)
    changed = spark.read.parquet(changed_path)
    terms_changed = not changed.isEmpty()
    if last is not None and known_on <= last and not terms_changed:
        return state, None

    through = known_on if last is None else max(last, known_on)
    billed = usage.where(F.col("usage_unit") == F.lit(unit))
    fresh = first_billed_copies(_pending(billed, last, through), contracts, unit)
    done = state.committed()
    if done is not None:
        seen = on_days(done, touched_days(fresh)).select("record_id", "usage_date").distinct()
        fresh = fresh.join(seen, ["record_id", "usage_date"], "left_anti")
    if terms_changed:
        again = first_billed_copies(_of_changed(_pending(billed, None, through), changed), contracts, unit)
        fresh = fresh.join(again.select("record_id"), "record_id", "left_anti").unionByName(again)
    priced = pricing.priced_usage(fresh, prices, contracts, discounts, unit, keep=("ingestion_date", "account_id"))
    rows_path = join_path(state.rows_dir, f"refresh={refresh}")
    write_table(priced, rows_path, sort_by=("usage_date",))
    for name, table in terms.items():
        write_table(table, join_path(state.terms_dir, f"refresh={refresh}", name))
    added = spark.read.parquet(rows_path)
    if before_commit is not None:
        before_commit(state, added)
    state.commit(through)
    return state, added


def ledger_as_known_on(state: LedgerState, known_on: dt.date) -> DataFrame:
    """The deduplicated priced rows of usage ingested by ``known_on``."""
    rows = state.committed()
    return rows.where(F.col("ingestion_date") <= F.lit(known_on)).select(
        *[F.col(c) for c in pricing.PRICED_COLUMNS]
    )


def incremental_ledger_refresh(
    spark: SparkSession, tables_dir: str, known_on=None, output_dir: str | None = None
) -> DataFrame:
    """Refresh the deduplicated priced ledger with newly landed usage and changed terms, and return it as known on
    ``known_on``, which defaults to the latest landing date in the data. Without any usage the ledger is empty."""
    out = output_dir or job_dir(spark, "incremental_ledger_refresh", tables_dir)
    t = load_billing_tables(spark, tables_dir)
    known_on = _as_date(known_on) or _latest_ingestion(t.usage)
    state, _ = refresh_ledger(spark, t.usage, t.prices, t.contracts, t.discounts, out, known_on)
    if state.committed() is None:
        return pricing.priced_usage(t.usage.limit(0), t.prices, t.contracts, t.discounts)
    return ledger_as_known_on(state, known_on or state.through)


# Daily spend --------------------------------------------------------------------------------------------------------

DAILY_KEYS = ("contract_id", "usage_date")


def daily_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAILY_KEYS).agg(
        F.sum("contract_cost_usd").alias("daily_spend"),
        F.sum("list_cost_usd").alias("daily_list_cost"),
        F.sum("dbus").alias("dbus"),
    )


def current_daily(log: DataFrame) -> DataFrame:
    """The latest value of every (contract, day) in a change log of recomputed rows tagged with ``step``."""
    values = [c for c in log.columns if c not in (*DAILY_KEYS, "step")]
    latest = log.groupBy(*DAILY_KEYS).agg(F.max_by(F.struct(*values), F.col("step")).alias("v"))
    return latest.select(*DAILY_KEYS, "v.*")


def merge_daily_spend(
    spark: SparkSession,
    usage: DataFrame,
    prices: DataFrame,
    contracts: DataFrame,
    discounts: DataFrame,
    out: str,
    through: dt.date | None,
) -> DataFrame:
    """Apply the batches up to ``through``: refresh the ledger, recompute the (contract, day) keys that new or changed
    rows touch over everything ingested so far, and append those to the change log. Returns the current table.

    A key whose last row is gone, because its contract or price was withdrawn, is logged as no longer ``present``.
    """
    log_dir = join_path(out, "daily_changes")

    def recompute_touched(state: LedgerState, added: DataFrame) -> None:
        step = state.next_sequence
        replaced = state.replaced()
        keys = added.select(*DAILY_KEYS)
        touched = (keys if replaced is None else keys.unionByName(replaced.select(*DAILY_KEYS))).distinct().persist()
        sums = daily_sums(on_days(state.committed(also=1), touched_days(touched))).withColumn("present", F.lit(True))
        recomputed = touched.join(sums, list(DAILY_KEYS), "left").withColumn("step", F.lit(step))
        write_table(recomputed, join_path(log_dir, f"step={step}"), sort_by=("usage_date",))
        touched.unpersist()

    state, _ = refresh_ledger(
        spark, usage, prices, contracts, discounts, join_path(out, "ledger"), through, before_commit=recompute_touched
    )
    log = read_if_present(spark, log_dir)
    if log is None:
        return daily_sums(pricing.priced_usage(usage.limit(0), prices, contracts, discounts))
    return current_daily(log.where(F.col("step") < state.next_sequence)).where("present").drop("present")


def daily_spend_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None, through=None) -> DataFrame:
    """Keep daily spend per contract current by merging each landed usage batch; returns the current table."""
    out = output_dir or job_dir(spark, "daily_spend_merge", tables_dir)
    t = load_billing_tables(spark, tables_dir)
    through = _as_date(through) or _latest_ingestion(t.usage)
    return merge_daily_spend(spark, t.usage, t.prices, t.contracts, t.discounts, out, through)
