"""DuckDB reference SQL for the reports, used to test the Spark plans against an independent engine.

Each ``sql/<name>.sql`` states one report over the raw tables, registered as views named ``usage_records``,
``list_prices``, ``contracts``, ``discount_rates`` and ``sku_discount_rates``. Files that use the shared pricing
CTEs (``priced_usage`` and friends) get ``sql/pricing_prefix.sql`` put in front; a body may open with
``, name AS (...)`` to add CTEs of its own, and a file whose first line is ``-- recursive`` has them declared
``WITH RECURSIVE``. Date parameters are written ``{{as_of}}``, ``{{known_on}}`` or ``{{on_date}}``.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

PREFIX_CTES = ("valid_contracts", "price_versions", "in_window", "matched", "priced_full", "priced_usage")

# When a date parameter is not given, reports run as of the latest usage date in the data.
LATEST_USAGE_DATE = "(SELECT max(usage_date) FROM usage_records)"


def _read(name: str) -> str:
    return resources.files("spendmeter.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    folder = resources.files("spendmeter.plans").joinpath("sql")
    names = [p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "pricing_prefix")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _literal(value) -> str:
    if value is None:
        return LATEST_USAGE_DATE
    if isinstance(value, (dt.date, str)):
        return f"DATE '{value}'"
    return str(value)


def reference_sql(name: str, **params) -> str:
    """Full DuckDB SQL of one report, with its date parameters filled in (default: latest usage date)."""
    raw = _read(name)
    body = _strip_comments(raw)
    values = {k: _literal(params.get(k)) for k in ("as_of", "known_on", "on_date")}
    values.update({k: _literal(v) for k, v in params.items() if k not in values})
    uses_prefix = any(re.search(rf"\b{cte}\b", body) for cte in PREFIX_CTES)
    if uses_prefix:
        sql = _strip_comments(_read("pricing_prefix")) + "\n" + body
    elif body.startswith(","):
        sql = "WITH " + body[1:].lstrip()
    else:
        sql = body
    if raw.startswith("-- recursive"):
        sql = re.sub(r"^WITH\b", "WITH RECURSIVE", sql, count=1)
    for key, value in values.items():
        sql = sql.replace("{{" + key + "}}", value)
    return sql
