"""Incremental and streaming jobs end where a full recompute ends, also when run in steps, rerun, or stopped."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from spendmeter.operators import pricing
from spendmeter.plans import incremental
from spendmeter.sources import storage
from spendmeter.sources.schemas import USAGE_RECORDS
from spendmeter.sources.tables import load_billing_tables, table_path
from spendmeter.streaming.usage_stream import UsageStream, id_runs


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def full_ledger(t, known_on=None):
    usage = t.usage if known_on is None else t.usage.where(F.col("ingestion_date") <= F.lit(known_on))
    return pricing.priced_usage_deduplicated(usage, t.prices, t.contracts, t.discounts)


STEPS = (dt.date(2023, 6, 30), dt.date(2024, 12, 31), dt.date(2026, 12, 31))


def test_ledger_refresh_in_steps_matches_full_recompute(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    for known_on in STEPS:
        got = incremental.incremental_ledger_refresh(spark, sf0001, known_on=known_on, output_dir=out_dir)
        assert rows_of(got) == rows_of(full_ledger(t, known_on))
    again = incremental.incremental_ledger_refresh(spark, sf0001, known_on=STEPS[-1], output_dir=out_dir)
    assert rows_of(again) == rows_of(full_ledger(t, STEPS[-1]))
    earlier = incremental.incremental_ledger_refresh(spark, sf0001, known_on=STEPS[0], output_dir=out_dir)
    assert rows_of(earlier) == rows_of(full_ledger(t, STEPS[0]))


def test_copies_landing_on_different_days_are_priced_once(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    # Deliver every record a second time 40 days after its first landing.
    late_copies = t.usage.withColumn("ingestion_date", F.date_add("ingestion_date", 40))
    usage = t.usage.unionByName(late_copies)
    known_on = dt.date(2026, 12, 31)
    for step in (dt.date(2024, 1, 1), known_on):
        _, _ = incremental.refresh_ledger(spark, usage, t.prices, t.contracts, t.discounts, out_dir, step)
    state = incremental.LedgerState(spark, out_dir)
    got = incremental.ledger_as_known_on(state, known_on)
    assert rows_of(got) == rows_of(full_ledger(t, known_on))


def test_stop_before_commit_is_redone(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    incremental.refresh_ledger(spark, t.usage, t.prices, t.contracts, t.discounts, out_dir, STEPS[0])

    def stop(*_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        incremental.refresh_ledger(spark, t.usage, t.prices, t.contracts, t.discounts, out_dir, STEPS[1], before_commit=stop)
    state = incremental.LedgerState(spark, out_dir)
    assert state.through == STEPS[0]
    assert rows_of(incremental.ledger_as_known_on(state, STEPS[1])) == rows_of(full_ledger(t, STEPS[0]))
    incremental.refresh_ledger(spark, t.usage, t.prices, t.contracts, t.discounts, out_dir, STEPS[1])
    state = incremental.LedgerState(spark, out_dir)
    assert rows_of(incremental.ledger_as_known_on(state, STEPS[1])) == rows_of(full_ledger(t, STEPS[1]))


def test_daily_spend_merge_in_steps(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    for through in STEPS:
        got = incremental.daily_spend_merge(spark, sf0001, output_dir=out_dir, through=through)
        expected = incremental.daily_sums(full_ledger(t, through))
        assert rows_of(got) == rows_of(expected, got.columns)


def test_changed_terms_reprice_old_usage(spark, sf0001, out_dir):
    """Contracts, prices and discounts that come, change or go after a refresh count as if they had always been so."""
    t = load_billing_tables(spark, sf0001)
    half = t.contracts.where("contract_id % 2 = 0")
    skus = [r.sku_name for r in t.prices.select("sku_name").distinct().orderBy("sku_name").limit(3).collect()]
    dearer = t.prices.withColumn("pricing", F.when(F.col("sku_name") == skus[0], F.col("pricing").withField("default", F.lit("9.5").cast("decimal(12,6)"))).otherwise(F.col("pricing")))
    free = t.discounts.withColumn("discount_pct", F.when(F.col("contract_id") % 3 == 0, F.lit("0.9").cast("decimal(5,4)")).otherwise(F.col("discount_pct")))
    refreshes = [
        (STEPS[1], t.prices.where(F.col("sku_name") != skus[1]), half, t.discounts),
        (STEPS[1], t.prices, half, t.discounts),  # only a price is new, no usage
        (STEPS[2], dearer, t.contracts, t.discounts),
        (STEPS[2], dearer, t.contracts, free),
        (STEPS[2], t.prices, t.contracts.where("contract_id % 4 <> 0"), free),  # contracts are withdrawn
    ]
    for known_on, prices, contracts, discounts in refreshes:
        usage = t.usage.where(F.col("ingestion_date") <= F.lit(known_on))
        expected = pricing.priced_usage_deduplicated(usage, prices, contracts, discounts)
        daily = incremental.merge_daily_spend(spark, t.usage, prices, contracts, discounts, out_dir, known_on)
        ledger = incremental.ledger_as_known_on(incremental.LedgerState(spark, f"{out_dir}/ledger"), known_on)
        assert rows_of(ledger) == rows_of(expected)
        assert rows_of(daily) == rows_of(incremental.daily_sums(expected), daily.columns)


def test_no_usage_gives_empty_tables(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    tables = os.path.join(out_dir, "tables")
    t.usage.limit(0).write.parquet(f"{tables}/usage_records.parquet")
    for name, table in (("list_prices", t.prices), ("contracts", t.contracts), ("discount_rates", t.discounts)):
        table.write.parquet(f"{tables}/{name}.parquet")
    assert incremental.incremental_ledger_refresh(spark, tables, output_dir=f"{out_dir}/a").count() == 0
    assert incremental.daily_spend_merge(spark, tables, output_dir=f"{out_dir}/b").count() == 0


def test_usage_upsert_merge_in_steps(spark, sf0001, out_dir):
    t = load_billing_tables(spark, sf0001)
    for through in STEPS:
        got = incremental.usage_upsert_merge(spark, sf0001, output_dir=out_dir, through=through)
        expected = t.usage.where(F.col("ingestion_date") <= F.lit(through)).dropDuplicates(["record_id"])
        assert got.count() == expected.count() == got.select("record_id").distinct().count()
        assert rows_of(got, ["record_id", "usage_quantity", "ingestion_date"]) == rows_of(
            expected, ["record_id", "usage_quantity", "ingestion_date"]
        )
    again = incremental.usage_upsert_merge(spark, sf0001, output_dir=out_dir, through=STEPS[-1])
    assert again.count() == got.count()


def usage_rows(spark, rows):
    """Usage with the given ``record_id``, ``usage_date``, quantity and ``ingestion_date``; all else is missing."""
    given = spark.createDataFrame(rows, "record_id string, usage_date date, usage_quantity int, ingestion_date date")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in USAGE_RECORDS.fields])


def test_merge_replaces_corrected_records_and_rewrites_only_their_months(spark, out_dir):
    jan, feb, mar = (dt.date(2025, month, 5) for month in (1, 2, 3))
    landed = [dt.date(2025, 4, day) for day in (1, 2, 3, 4)]
    usage = usage_rows(spark, [
        ("stays", jan, 1, landed[0]), ("moves", feb, 2, landed[0]), ("grows", mar, 3, landed[0]), (None, mar, 4, landed[0]), ("undated", None, 5, landed[0]),
        ("moves", mar, 20, landed[1]), ("new", mar, 6, landed[1]), ("new", mar, 60, landed[2]),
        ("grows", mar, 30, landed[3]), (None, mar, 40, landed[3]), ("undated", mar, 50, landed[3]),
    ])
    expected = [
        {("stays", jan, 1), ("moves", feb, 2), ("grows", mar, 3), (None, mar, 4), ("undated", None, 5)},
        {("stays", jan, 1), ("moves", mar, 20), ("grows", mar, 3), (None, mar, 4), ("undated", None, 5), ("new", mar, 60)},
        {("stays", jan, 1), ("moves", mar, 20), ("grows", mar, 30), (None, mar, 40), ("undated", mar, 50), ("new", mar, 60)},
    ]
    months = [{"2025-01": 0, "2025-02": 0, "2025-03": 0, "none": 0}, {"2025-01": 0, "2025-03": 1, "none": 0}, {"2025-01": 0, "2025-03": 2}]
    for through, rows, parts in zip((landed[0], landed[2], landed[3]), expected, months):
        for _ in range(2):  # merging again changes nothing
            table = incremental.merge_usage_batches(spark, usage, out_dir, through)
            assert sorted(map(str, table.select("record_id", "usage_date", F.col("usage_quantity").cast("int")).collect())) == sorted(
                str(Row(record_id=i, usage_date=day, usage_quantity=n)) for i, day, n in rows)
            assert incremental.MergedUsage(spark, out_dir).months == parts


def test_a_merge_that_was_stopped_is_redone(spark, out_dir, monkeypatch):
    day = dt.date(2025, 1, 5)
    usage = usage_rows(spark, [("a", day, 1, day), ("a", day, 2, day + dt.timedelta(1))])
    incremental.merge_usage_batches(spark, usage, out_dir, day)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(incremental, "write_marker", stop)
        incremental.merge_usage_batches(spark, usage, out_dir)
    assert [int(r.usage_quantity) for r in incremental.MergedUsage(spark, out_dir).rows().collect()] == [1]
    assert [int(r.usage_quantity) for r in incremental.merge_usage_batches(spark, usage, out_dir).collect()] == [2]


def test_merge_without_usage_gives_an_empty_table(spark, out_dir):
    table = incremental.merge_usage_batches(spark, usage_rows(spark, []), out_dir)
    assert table.columns == USAGE_RECORDS.names and table.count() == 0


def brute_force_alerts(t):
    """Earliest landing day whose rows alone put each contract over budget, replaying landing days in order."""
    priced = pricing.priced_usage_deduplicated(t.usage, t.prices, t.contracts, t.discounts, keep=("ingestion_date",))
    amounts = {r.contract_id: r.contract_amount_usd for r in t.contracts.collect()}
    rows = priced.select("contract_id", "usage_date", "ingestion_date", "contract_cost_usd").collect()
    alerts = {}
    for cid in {r.contract_id for r in rows}:
        mine = [r for r in rows if r.contract_id == cid]
        for landed in sorted({r.ingestion_date for r in mine}):
            totals = {}
            for r in mine:
                if r.ingestion_date <= landed and r.contract_cost_usd is not None:
                    totals[r.usage_date] = totals.get(r.usage_date, 0) + r.contract_cost_usd
            running = 0
            hit = False
            for day in sorted(totals):
                running += totals[day]
                if float(running) > amounts[cid]:
                    hit = True
                    break
            if hit:
                alerts[cid] = landed
                break
    return alerts


def test_stream_restarted_halfway_matches_batch(spark, sf001, out_dir):
    t = load_billing_tables(spark, sf001)
    staged = os.path.join(out_dir, "staged")
    months = sorted(
        r[0] for r in t.usage.select(F.date_format("ingestion_date", "yyyy-MM")).distinct().collect()
    )
    # Group landing months into eight files, written in landing order.
    chunks = [sorted(months)[i * len(months) // 8 : (i + 1) * len(months) // 8] for i in range(8)]
    for i, chunk in enumerate(chunks):
        part = t.usage.where(F.date_format("ingestion_date", "yyyy-MM").isin(chunk))
        part.coalesce(1).write.parquet(os.path.join(staged, f"batch{i}"))
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)

    def land(i):
        src = os.path.join(staged, f"batch{i}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(landing, f"batch{i:02d}-{name}"))

    state_dir = os.path.join(out_dir, "stream")

    def run():
        s = UsageStream(
            spark, landing, t.prices, t.contracts, t.discounts, state_dir, max_files_per_trigger=1, compact_every=3
        )
        s.run()
        return s

    for i in range(4):
        land(i)
    run()
    for i in range(4, 8):
        land(i)
    s = run()
    expected = full_ledger(t)
    assert rows_of(s.ledger()) == rows_of(expected)
    assert rows_of(s.daily_spend()) == rows_of(incremental.daily_sums(expected), s.daily_spend().columns)
    alerts = {r.contract_id: r.alerted_on for r in s.budget_alerts().collect()}
    assert alerts == brute_force_alerts(t)
    again = run()
    assert again.ledger().count() == expected.count()


@pytest.mark.parametrize("width", [2, 3, 16])
def test_few_runs_make_up_all_batches(width):
    complete = {(0, 1)}
    for end in range(1, 300):
        runs = id_runs(end, width)
        assert [i for first, n in runs for i in range(first, first + n)] == list(range(end))
        assert len(runs) <= (width - 1) * len(f"{end:b}")
        # Each run was complete when its last batch ended.
        complete |= {(end - width**k, width**k) for k in range(9) if end % width**k == 0}
        assert complete.issuperset(runs)


@pytest.mark.parametrize("compact_every", [1, 2])
def test_stream_counts_a_file_delivered_many_times_once(spark, sf0001, out_dir, compact_every):
    t = load_billing_tables(spark, sf0001)
    landing = os.path.join(out_dir, "landing")
    for _ in range(6):
        t.usage.coalesce(1).write.mode("append").parquet(landing)
    stream = UsageStream(spark, landing, t.prices, t.contracts, t.discounts, os.path.join(out_dir, "stream"), max_files_per_trigger=1, compact_every=compact_every)
    stream.run()
    assert stream.last_batch() == 5
    assert rows_of(stream.ledger()) == rows_of(full_ledger(t))


def test_stream_deduplicates_no_more_than_it_prices(spark, sf0001, out_dir):
    """Tags and metadata, and usage that no contract covers, are neither sorted nor shuffled."""
    t = load_billing_tables(spark, sf0001)
    stream = UsageStream(spark, sf0001, t.prices, t.contracts, t.discounts, out_dir)
    fresh = stream._new_records(t.usage.where("usage_unit = 'DBU'"), 0)
    assert not {"custom_tags", "usage_metadata", "identity_metadata"} & set(fresh.columns)
    covered = pricing.in_window_usage(t.usage, t.contracts).select("record_id").distinct()
    assert rows_of(fresh.select("record_id")) == rows_of(covered)


def test_markers_keep_the_latest_commit(spark, out_dir):
    path = os.path.join(out_dir, "progress")
    assert storage.read_marker(spark, path) is None
    storage.write_marker(spark, path, {"through": "2024-01-01"}, 0)
    storage.write_marker(spark, path, {"through": "2024-02-01"}, 1)
    assert storage.read_marker(spark, path) == {"through": "2024-02-01", "sequence": 1}


def test_default_output_needs_a_shared_folder(spark, sf0001):
    path = storage.job_dir(spark, "probe", table_path(sf0001, "usage_records"))
    assert "spendmeter" in path and path.endswith(storage.input_key(table_path(sf0001, "usage_records")))
