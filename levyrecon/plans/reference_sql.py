"""DuckDB SQL that states what each named query returns, used to test the Spark plans.

A query's SQL lives beside this module in ``sql/<name>.sql`` and reads tables registered as views
under their own names (ledger, levy_register, ...). Queries without such a file are tested by
hand-computed rows.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from levyrecon.functions.dates import as_date

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(
    name: str,
    run_date: dt.date | str | None = None,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> str:
    """SQL text for ``name`` with its dates filled in.

    A daily query takes ``run_date``; a range query takes ``start_date`` and ``end_date``.
    """
    if run_date is not None:
        start_date = end_date = run_date
    body = (SQL_DIR / f"{name}.sql").read_text()
    params = {
        "start_date": as_date(start_date).isoformat() if start_date else "",
        "end_date": as_date(end_date).isoformat() if end_date else "",
    }
    return Template(body).safe_substitute(params)
