"""Continuous pricing of landing usage with Structured Streaming.

The usage files are read as a file stream (new files in landing order) against static price, contract and discount
tables. A record counts once however often and however late it is delivered: each batch keeps one copy of a record and
leaves out those that earlier batches have priced. The ledger itself says which these are. The ids of every
``compact_every`` batches are merged into one run, as many of these runs into a longer one, and so on: a batch looks up a
few runs however long the stream has been going, and an id is copied once per length. Runs are sorted by usage date,
which copies share, so only the days that a batch touches are read.

Each micro-batch is handled in ``foreachBatch``, tagged with its batch id:

* the priced rows are written to ``ledger/batch_id=N``;
* every (contract, day) the batch touches gets its new totals (the previous totals plus the batch's sums) appended
  to ``daily_log/step=N``, sorted by day, so reading the touched days skips the other row groups; the current daily table keeps, per key, the row of the latest step;
* a landing day is judged once a later one has begun to land, however many batches it came in: contracts that first go
  over budget on it get one alert row in ``alerts/batch_id=N``. Costs of days not judged yet wait in ``open_costs/batch_id=N``.

Every output of batch N is written under N and only reads outputs of batches before N, so when a batch is replayed
after a failure it overwrites exactly what its first attempt wrote: no row is lost or doubled, and an alert is
raised once. The checkpoint records which files and batches are done.

Every ``compact_every`` batches the current daily totals and the raised alerts are also written as a snapshot, and
a batch reads only the newest snapshot before it plus the few log steps after it, by path; so a stream that has
run for thousands of batches still reads a bounded number of folders per batch.
"""

from __future__ import annotations

import os
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.functions.columns import CONTRACT_COST_TYPE
from spendmeter.operators import pricing
from spendmeter.operators.contracts import valid_contracts
from spendmeter.plans.incremental import current_daily, daily_sums, first_billed_copies, on_days, touched_days
from spendmeter.sources.schemas import USAGE_RECORDS
from spendmeter.sources.storage import join_path, read_if_present, write_table

DEFAULT_COMPACT_EVERY = 16

ALERT_SCHEMA = T.StructType(
    [T.StructField("contract_id", T.LongType()), T.StructField("alerted_on", T.DateType())]
)


ID_SCHEMA = T.StructType([USAGE_RECORDS["record_id"], USAGE_RECORDS["usage_date"]])


def id_runs(end: int, width: int) -> list[tuple[int, int]]:
    """The fewest runs, as first batch and length, that make up the batches before ``end``; lengths are
    powers of ``width``, which is at least 2."""
    runs, first, length = [], 0, 1
    while length * width <= end:
        length *= width
    while first < end:
        while first + length > end:
            length //= width
        runs.append((first, length))
        first += length
    return runs


def stream_source_path(path: str) -> str:
    """A file stream reads a folder or a glob; a single file becomes a glob matching just that file."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def first_alert_finder():
    """The per-contract alert search, self-contained so it ships to executors by value.

    For one contract: replay its landing days in order and return the first one whose rows, added to what was
    known before, push the running spend over the committed amount (or nothing). Running spend through each usage
    day is kept in a segment tree over the contract's usage days (adding a cost on day u adds it to every day from
    u on; the root holds the maximum), in exact integers of 10^-16 dollars, so each landed row costs O(log days).
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"contract_id": pd.Series([], dtype="int64"), "alerted_on": pd.Series([], dtype="object")})
        contract_id = int(pdf["contract_id"].iloc[0])
        amount = float(pdf["contract_amount_usd"].iloc[0])
        days = sorted(set(pdf["usage_date"]))
        index = {d: i for i, d in enumerate(days)}
        size = 1
        while size < len(days):
            size *= 2
        top = [0] * (2 * size)
        lazy = [0] * (2 * size)
        scale = Decimal(10) ** 16

        def units(cost) -> int:
            return 0 if cost is None or pd.isna(cost) else int(Decimal(cost) * scale)

        def add_from(lo: int, value: int, node: int = 1, left: int = 0, right: int = size) -> None:
            if right <= lo:
                return
            if lo <= left:
                top[node] += value
                lazy[node] += value
                return
            mid = (left + right) // 2
            add_from(lo, value, 2 * node, left, mid)
            add_from(lo, value, 2 * node + 1, mid, right)
            top[node] = lazy[node] + max(top[2 * node], top[2 * node + 1])

        # Leaves beyond the last real day must never win the maximum.
        floor = -(10**40)
        if len(days) < size:
            add_from(len(days), floor)

        def over() -> bool:
            return float(Decimal(top[1]) / scale) > amount

        prior = pdf[pdf["landed"].isna()]
        for day, cost in zip(prior["usage_date"], prior["cost"]):
            add_from(index[day], units(cost))
        fresh = pdf[pdf["landed"].notna()].sort_values("landed", kind="stable")
        landed_days = list(fresh["landed"])
        for i, (day, cost) in enumerate(zip(fresh["usage_date"], fresh["cost"])):
            add_from(index[day], units(cost))
            last_of_day = i + 1 == len(landed_days) or landed_days[i + 1] != landed_days[i]
            if last_of_day and over():
                return pd.DataFrame({"contract_id": [contract_id], "alerted_on": [landed_days[i]]})
        return none

    return run


class UsageStream:
    """The streaming ledger, daily spend and budget alerts of one landing folder, kept under ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        usage_path: str,
        prices: DataFrame,
        contracts: DataFrame,
        discounts: DataFrame,
        output_dir: str,
        unit: str = "DBU",
        max_files_per_trigger: int | None = None,
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.ids_merged = max(2, compact_every)
        self.usage_path = usage_path
        self.prices = prices
        self.contracts = contracts
        self.discounts = discounts
        self.unit = unit
        self.max_files_per_trigger = max_files_per_trigger
        self.ledger_dir = join_path(output_dir, "ledger")
        self.ids_dir = join_path(output_dir, "priced_ids")
        self.daily_dir = join_path(output_dir, "daily_log")
        self.alerts_dir = join_path(output_dir, "alerts")
        self.open_dir = join_path(output_dir, "open_costs")
        self.landing_dir = join_path(output_dir, "landing_day")
        self.daily_snapshots = join_path(output_dir, "daily_snapshot")
        self.alert_snapshots = join_path(output_dir, "alerts_snapshot")
        self.checkpoint = join_path(output_dir, "_checkpoint")

    # the stream --------------------------------------------------------------------------------------------------

    def source(self) -> DataFrame:
        reader = self.spark.readStream.schema(USAGE_RECORDS)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        usage = reader.parquet(stream_source_path(self.usage_path))
        return usage.where(F.col("usage_unit") == F.lit(self.unit))

    def _new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One copy of each record of the batch that a contract covers and no earlier batch has priced."""
        fresh = first_billed_copies(batch, self.contracts, self.unit)
        if not batch_id:
            return fresh
        seen = on_days(self._priced_ids(id_runs(batch_id, self.ids_merged)), touched_days(batch)).distinct()
        return fresh.join(seen, ["record_id", "usage_date"], "left_anti")

    def _priced_ids(self, runs: list[tuple[int, int]]) -> DataFrame:
        """``record_id`` and ``usage_date`` of the rows that the batches of ``runs`` have priced."""
        paths = [
            join_path(self.ids_dir, f"batches={n}", f"from={first}") if n > 1 else join_path(self.ledger_dir, f"batch_id={first}")
            for first, n in runs
        ]
        return self.spark.read.schema(ID_SCHEMA).parquet(*paths)

    def _merge_ids(self, end: int) -> None:
        """Write the runs of ids that are complete with the batches before ``end``, each from the shorter ones in it."""
        shorter = 1
        while end % (shorter * self.ids_merged) == 0:
            n = shorter * self.ids_merged
            ids = self._priced_ids([(first, shorter) for first in range(end - n, end, shorter)])
            run = ids.repartitionByRange("usage_date", "record_id")
            write_table(run, join_path(self.ids_dir, f"batches={n}", f"from={end - n}"), sort_by=("usage_date",))
            shorter = n

    def run(self) -> None:
        """Consume every file available now, then stop (restartable: the checkpoint resumes where it stopped)."""
        query = (
            self.source()
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # one micro-batch -----------------------------------------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        priced = pricing.priced_usage(
            self._new_records(batch, batch_id),
            self.prices,
            self.contracts,
            self.discounts,
            self.unit,
            keep=("ingestion_date",),
        )
        batch_path = join_path(self.ledger_dir, f"batch_id={batch_id}")
        write_table(priced, batch_path, sort_by=("usage_date",))
        added = self.spark.read.parquet(batch_path)
        write_table(
            self._updated_days(added, batch_id).withColumn("step", F.lit(batch_id)),
            join_path(self.daily_dir, f"step={batch_id}"),
            sort_by=("usage_date",),
        )
        self._judge_landed(batch, added, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._merge_ids(batch_id + 1)
            daily = self._daily(end=batch_id + 1, snapshot_below=batch_id)
            write_table(daily, join_path(self.daily_snapshots, f"step={batch_id}"), sort_by=("usage_date",))
            alerts = self._alerts(end=batch_id + 1, snapshot_below=batch_id)
            write_table(alerts, join_path(self.alert_snapshots, f"batch_id={batch_id}"))

    # state as of a batch ----------------------------------------------------------------------------------------

    def _snapshot_step(self, below: int) -> int:
        """The newest snapshot step smaller than ``below`` (snapshots are taken at steps k x compact_every - 1)."""
        return (below // self.compact_every) * self.compact_every - 1

    def _steps(self, log_dir: str, col: str, first: int, end: int) -> DataFrame | None:
        """Log steps ``first .. end - 1`` read by their paths (every batch writes each of its logs)."""
        if first >= end:
            return None
        paths = [join_path(log_dir, f"{col}={i}") for i in range(first, end)]
        return self.spark.read.option("basePath", log_dir).parquet(*paths)

    def _daily(self, end: int, snapshot_below: int, days: list | None = None) -> DataFrame | None:
        """Daily totals after the batches before ``end``: newest snapshot below ``snapshot_below`` plus the log."""
        snap = self._snapshot_step(snapshot_below)
        parts = []
        if snap >= 0:
            parts.append(
                self.spark.read.parquet(join_path(self.daily_snapshots, f"step={snap}")).withColumn("step", F.lit(snap))
            )
        tail = self._steps(self.daily_dir, "step", snap + 1, end)
        if tail is not None:
            parts.append(tail)
        if not parts:
            return None
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if days is not None:
            log = log.where(F.col("usage_date").isin(days))
        return current_daily(log)

    def _alerts(self, end: int, snapshot_below: int) -> DataFrame:
        """Alerts raised by the batches before ``end``."""
        snap = self._snapshot_step(snapshot_below)
        parts = []
        if snap >= 0:
            parts.append(self.spark.read.parquet(join_path(self.alert_snapshots, f"batch_id={snap}")))
        tail = self._steps(self.alerts_dir, "batch_id", snap + 1, end)
        if tail is not None:
            parts.append(tail.select("contract_id", "alerted_on"))
        if not parts:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def last_batch(self) -> int | None:
        """The newest batch whose daily step is written (from the file listing, no data read)."""
        log = read_if_present(self.spark, self.daily_dir)
        if log is None:
            return None
        steps = [int(m.group(1)) for f in log.inputFiles() for m in [re.search(r"step=(\d+)", f)] if m]
        return max(steps) if steps else None

    def _updated_days(self, added: DataFrame, batch_id: int) -> DataFrame:
        """New totals of the (contract, day) keys this batch touches: earlier totals plus the batch's own sums."""
        delta = daily_sums(added)
        earlier = self._daily(end=batch_id, snapshot_below=batch_id, days=touched_days(delta))
        if earlier is None:
            return delta
        before = earlier.join(delta.select("contract_id", "usage_date"), ["contract_id", "usage_date"], "left_semi")
        joined = delta.alias("d").join(before.alias("b"), ["contract_id", "usage_date"], "left")

        def plus(col: str, precision: int, scale: int) -> F.Column:
            # One digit narrower before adding, so the sum keeps every fractional digit.
            narrow = f"decimal({precision - 1},{scale})"
            d, b = F.col(f"d.{col}").cast(narrow), F.col(f"b.{col}").cast(narrow)
            zero = F.lit(0).cast(narrow)
            total = F.coalesce(b, zero) + F.coalesce(d, zero)
            return F.when(d.isNull() & b.isNull(), F.lit(None)).otherwise(total).cast(
                f"decimal({precision},{scale})"
            ).alias(col)

        return joined.select(
            "contract_id",
            "usage_date",
            plus("daily_spend", 38, 16),
            plus("daily_list_cost", 38, 12),
            plus("dbus", 28, 6),
        )

    def _judge_landed(self, batch: DataFrame, added: DataFrame, batch_id: int) -> None:
        """Write the alerts of the landing days that are complete with this batch, and the costs of the day still open."""
        waiting = self._steps(self.open_dir, "batch_id", max(0, batch_id - 1), batch_id)
        before = self._steps(self.landing_dir, "batch_id", max(0, batch_id - 1), batch_id)
        days = batch.select("ingestion_date")
        days = days if before is None else days.unionByName(before.select("ingestion_date"))
        latest = days.agg(F.max("ingestion_date").alias("ingestion_date"))
        landing_path = join_path(self.landing_dir, f"batch_id={batch_id}")
        write_table(latest.coalesce(1), landing_path)
        open_day = F.lit(self.spark.read.parquet(landing_path).first()[0])

        costs = added.groupBy("contract_id", F.col("ingestion_date").alias("landed"), "usage_date").agg(
            F.sum("contract_cost_usd").cast(CONTRACT_COST_TYPE).alias("cost")
        )
        if waiting is not None:
            costs = costs.unionByName(waiting.select(costs.columns))
        write_table(costs.where(F.col("landed") >= open_day), join_path(self.open_dir, f"batch_id={batch_id}"))
        alerts = self._alerts_of(costs.where(F.col("landed") < open_day), waiting, batch_id)
        write_table(alerts, join_path(self.alerts_dir, f"batch_id={batch_id}"))

    def _alerts_of(self, costs: DataFrame, waiting: DataFrame | None, end: int) -> DataFrame:
        """Contracts not alerted by the batches before ``end`` that ``costs`` first take over their amount, with the earliest
        landing day showing it.

        Per contract, the daily totals of those batches, less the costs still ``waiting`` among them, are replayed with
        ``costs`` added landing day by landing day (``applyInPandas``; a group holds one contract's days, not its usage rows).
        """
        c = valid_contracts(self.contracts).select("contract_id", "contract_amount_usd")
        costs = costs.join(self._alerts(end=end, snapshot_below=end).select("contract_id"), "contract_id", "left_anti")
        candidates = costs.select("contract_id").distinct()

        def judged(rows: DataFrame, cost: Column) -> DataFrame:
            rows = rows.join(candidates, "contract_id", "left_semi")
            return rows.select("contract_id", F.lit(None).cast("date").alias("landed"), "usage_date", cost.cast(CONTRACT_COST_TYPE).alias("cost"))

        earlier = self._daily(end=end, snapshot_below=end)
        if earlier is not None:
            costs = costs.unionByName(judged(earlier, F.col("daily_spend")))
        if waiting is not None:
            costs = costs.unionByName(judged(waiting, -F.col("cost")))
        return costs.join(c, "contract_id", "inner").groupBy("contract_id").applyInPandas(first_alert_finder(), ALERT_SCHEMA)

    # outputs -------------------------------------------------------------------------------------------------------

    def ledger(self) -> DataFrame:
        rows = read_if_present(self.spark, self.ledger_dir)
        if rows is None:
            return pricing.priced_usage(
                self.spark.createDataFrame([], USAGE_RECORDS), self.prices, self.contracts, self.discounts
            )
        return rows.select(*pricing.PRICED_COLUMNS)

    def daily_spend(self) -> DataFrame:
        last = self.last_batch()
        daily = None if last is None else self._daily(end=last + 1, snapshot_below=last + 1)
        return daily_sums(self.ledger()) if daily is None else daily

    def budget_alerts(self) -> DataFrame:
        """Contracts over budget on some day using all rows: the first such day and the landing day that first
        showed the commitment exceeded."""
        daily = self.daily_spend()
        c = valid_contracts(self.contracts).select("contract_id", "contract_amount_usd")
        w = Window.partitionBy("contract_id").orderBy("usage_date").rowsBetween(Window.unboundedPreceding, 0)
        running = daily.join(c, "contract_id", "inner").withColumn(
            "cum", F.sum(F.coalesce(F.col("daily_spend"), F.lit(0).cast(CONTRACT_COST_TYPE))).over(w)
        )
        over = running.where(F.col("cum").cast("double") > F.col("contract_amount_usd"))
        first_day = over.groupBy("contract_id").agg(F.min("usage_date").alias("over_budget_date"))
        last = self.last_batch()
        alerts = self.spark.createDataFrame([], ALERT_SCHEMA)
        if last is not None:  # nothing more has landed so far, so the open day counts as it stands
            still_open = self._steps(self.open_dir, "batch_id", last, last + 1).drop("batch_id")
            alerts = self._alerts(last + 1, last + 1).unionByName(self._alerts_of(still_open, still_open, last + 1))
        first_alert = alerts.groupBy("contract_id").agg(F.min("alerted_on").alias("alerted_on"))
        return first_day.join(first_alert, "contract_id", "left").select("contract_id", "over_budget_date", "alerted_on")


def open_stream(
    spark: SparkSession, tables_dir: str, output_dir: str, max_files_per_trigger: int | None = None
) -> UsageStream:
    from spendmeter.sources.tables import load_billing_tables, table_path

    t = load_billing_tables(spark, tables_dir)
    return UsageStream(
        spark,
        table_path(tables_dir, "usage_records"),
        t.prices,
        t.contracts,
        t.discounts,
        output_dir,
        max_files_per_trigger=max_files_per_trigger,
    )


def _default_dir(spark: SparkSession, tables_dir: str) -> str:
    from spendmeter.sources.storage import job_dir

    return job_dir(spark, "usage_stream", tables_dir)


def streaming_priced_ledger(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price usage continuously as it lands; returns the ledger once every available file is consumed."""
    s = open_stream(spark, tables_dir, output_dir or _default_dir(spark, tables_dir))
    s.run()
    return s.ledger()


def streaming_daily_spend(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily spend per contract maintained from the usage stream, late corrections included."""
    s = open_stream(spark, tables_dir, output_dir or _default_dir(spark, tables_dir))
    s.run()
    return s.daily_spend()


def streaming_budget_alerts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One alert per contract when landed usage first shows its commitment exceeded."""
    s = open_stream(spark, tables_dir, output_dir or _default_dir(spark, tables_dir))
    s.run()
    return s.budget_alerts()
