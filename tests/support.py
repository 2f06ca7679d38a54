"""Test helpers for comparing results, overriding Spark config and inspecting query plans."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb

from parcelscope.queries.duckdb_sql import build_statement
from parcelscope.sources.schemas import TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_reference_sql(folder, query_name):
    """Run a named DuckDB reference query on the tables in a folder and return its relation."""
    connection = duckdb.connect()
    # Use a single thread so that sums repeated within a statement give identical results.
    connection.execute("SET threads = 1")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection.sql(build_statement(query_name))


def fetch_reference_rows(folder, query_name):
    """Return the result of `run_reference_sql` as a list of dictionaries."""
    relation = run_reference_sql(folder, query_name)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def collect_rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict() for row in df.collect()]


def assert_matches_sql(df, folder, query_name):
    """Assert that column names, types and rows match a named DuckDB reference query."""
    relation = run_reference_sql(folder, query_name)
    duckdb_types = [str(dtype).lower() for dtype in relation.types]
    spark_types = [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
    assert dict(df.dtypes) == dict(zip(relation.columns, spark_types)), (
        df.dtypes,
        duckdb_types,
    )
    expected = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual, expected, rel_tol=1e-9):
    """Assert that row dicts match in any order: floats within `rel_tol`, other values exactly."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(row[name], float):
                matches = math.isclose(row[name], value, rel_tol=rel_tol, abs_tol=1e-12)
            else:
                matches = row[name] == value
            assert matches, f"{name} differs:\n{row}\n{expected_row}"


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in values if isinstance(value, float)]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text; after a collect, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df):
    """Return the input column names of each planned shuffle. Call before executing `df`."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
