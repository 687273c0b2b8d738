"""DuckDB SQL stating the results of the jobs that SQL can state exactly.

Each statement runs over the input tables registered as views under their
names. The store-cell jobs share ``sql/stored_counters.sql``, which types
every key of the store and gives the first reason it cannot be imported. The
JSON decoding of messages has no faithful SQL counterpart, so the jobs that
depend on it are checked in the tests against a row-at-a-time model instead.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
SHARED = "stored_counters"

JOBS_WITH_SQL = (
    "counter_cells_import",
    "counter_cells_quarantine",
    "counter_scan",
    "counter_range_scan",
    "counter_get",
    "counter_cells_export",
    "counter_row_key_decode",
    "counter_versions",
    "utc_write_stamp",
    "replay_dedup",
    "duplicate_messages",
    "event_stream_source",
)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip()


def _body(sql: str) -> str:
    """The statement without its leading comment lines."""
    lines = sql.splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def statement(job: str) -> str:
    sql = _body(_read(job))
    if SHARED not in sql:
        return sql
    shared = f"{SHARED} AS (\n{_body(_read(SHARED))}\n)"
    if sql.upper().startswith("WITH "):
        return f"WITH {shared},\n{sql[5:]}"
    return f"WITH {shared}\n{sql}"


def statements() -> dict[str, str]:
    return {job: statement(job) for job in JOBS_WITH_SQL}
