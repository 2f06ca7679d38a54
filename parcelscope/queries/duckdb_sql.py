"""DuckDB reference SQL that the tests use to verify query results.

Each statement is stored in `sql/AREA/NAME.sql` and reads the source tables as views. A
`-- uses: a, b` line declares dependencies on other statements, which are included as CTEs of the
same name. Sketches and fitted models have no reference SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).with_name("sql").glob("*/*.sql"))
}
DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    dependencies = []
    for line in _read_sql(name).splitlines():
        if line.startswith(DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(DEPENDENCY_PREFIX).split(","):
                dependencies += _resolve_dependencies(dependency.strip())
    return list(dict.fromkeys([*dependencies, name]))
