"""SQL statements of what jobs return, for the jobs whose result plain SQL can state.

Each ``.sql`` file beside this module computes what one job returns, over views
named like the raw tables. A file may embed another as ``{name}``. The SQL runs
on DuckDB in the test suite; the jobs themselves never use it.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file computing its result.
JOB_SQL = {
    "dedup_keep_first": "dedup_keep_first",
    "checkpoint_batches": "checkpoint_batches",
    "detail_fetch_outcomes": "detail_fetch_outcomes",
    "late_arrivals": "late_arrivals",
    "quarantine_bad_fetches": "quarantine_bad_fetches",
    "ingest_list_pages": "list_page_records",
    "append_new_games": "unioned_list",
    "stream_overdue_details": "overdue_details",
    "pending_details": "pending_details",
    "duplicate_audit": "feed_key_audit",
    "detail_drift": "detail_drift",
}


@cache
def sql_text(name: str) -> str:
    """SQL of one file with embedded files expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for other in sorted(p.stem for p in SQL_DIR.glob("*.sql")):
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, _body(sql_text(other)))
    return text


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def job_sql() -> dict[str, str]:
    return {job: sql_text(f) for job, f in JOB_SQL.items()}
