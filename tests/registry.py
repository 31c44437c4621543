"""Every report by name, as a function of (spark, tables_dir), with writing jobs given a fresh output folder."""

from __future__ import annotations

import tempfile

from spendmeter.plans import incremental, jobs, runs
from spendmeter.streaming import usage_stream

WRITING = {
    "usage_ledger": jobs.usage_ledger,
    "dashboard_datasets": jobs.dashboard_datasets,
    "contract_validation": jobs.contract_validation,
    "price_history_repair": jobs.price_history_repair,
    "usage_validation_quarantine": jobs.usage_validation_quarantine,
    "usage_landing_ingest": jobs.usage_landing_ingest,
    "usage_delivery_intake": jobs.usage_delivery_intake,
    "usage_upsert_merge": incremental.usage_upsert_merge,
    "incremental_ledger_refresh": incremental.incremental_ledger_refresh,
    "daily_spend_merge": incremental.daily_spend_merge,
    "streaming_priced_ledger": usage_stream.streaming_priced_ledger,
    "streaming_daily_spend": usage_stream.streaming_daily_spend,
    "streaming_budget_alerts": usage_stream.streaming_budget_alerts,
}


def report(name: str):
    """The report ``name`` as a function of (spark, tables_dir)."""
    if name in WRITING:
        job = WRITING[name]

        def run(spark, tables_dir):
            return job(spark, tables_dir, output_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))

        return run
    return getattr(runs, name)
