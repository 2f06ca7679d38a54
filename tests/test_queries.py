"""Check every query's result and physical plan on generated, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from parcelscope.queries import build_catalog
from parcelscope.queries.duckdb_sql import SQL_FILES
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = build_catalog()

# Plan nodes for all-pairs joins and row-at-a-time Python UDFs.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_no_forbidden_nodes(df):
    plan = get_physical_plan(df)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module")
def intermediate_plans_checked(spark):
    """Also check checkpointed and written DataFrames, whose lineage the final plan omits."""

    def with_plan_check(method, get_df):
        def wrapper(instance, *args, **kwargs):
            assert_no_forbidden_nodes(get_df(instance))
            return method(instance, *args, **kwargs)

        return wrapper

    df_cls = type(spark.range(0))
    writer_cls = DataFrameWriter
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_cls, "checkpoint", with_plan_check(df_cls.checkpoint, lambda df: df)
        )
        patch.setattr(
            writer_cls,
            "parquet",
            with_plan_check(writer_cls.parquet, lambda writer: writer._df),
        )
        yield


def check_query(spark, tables, name):
    df = QUERIES[name](spark, tables)
    assert_no_forbidden_nodes(df)
    if name in SQL_FILES:
        assert_matches_sql(df, tables, name)
    else:
        df.collect()


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder", "empty_folder"])
def outcomes(request, spark, intermediate_plans_checked):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tables = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    names = [case["name"] for case in cases if case["outcomes"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check_query, spark, tables, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()


def test_every_sql_file_belongs_to_a_query_or_is_shared():
    for name, path in SQL_FILES.items():
        if path.parent.name != "shared":
            assert QUERIES[name].__module__ == f"parcelscope.queries.{path.parent.name}"
