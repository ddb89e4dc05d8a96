"""Reference SQL for jobs whose result SQL can state exactly.

Each ``<query>.sql`` file beside the job modules is a DuckDB query over the
raw tables registered as views under their table names.  Tests run both the
Spark job and the SQL and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Jobs whose rows must equal another job's rows use that job's SQL.
SAME_ROWS_AS = {
    "page_views_skewed": "page_views",
    "click_running_max_stream": "click_running_max",
    "click_count_windows_stream": "click_count_windows",
    "channel_clicks_live": "click_widen",
}


def names() -> list[str]:
    return sorted([p.stem for p in _HERE.glob("*.sql")] + list(SAME_ROWS_AS))


def sql_for(name: str) -> str:
    return (_HERE / f"{SAME_ROWS_AS.get(name, name)}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
