"""DuckDB reference SQL that the tests use to verify the results of the exact corpus queries."""

from __future__ import annotations

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query, which expects its input tables as views."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")
