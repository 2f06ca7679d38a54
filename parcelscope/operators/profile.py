"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.operators.distribution import Distribution
from parcelscope.operators.frames import with_all_groups

QUARTILE_COLUMNS = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return the count, mean, sample std, min, max and exact quartiles of each named measure."""
    # Identify measures by index until the end, as integers are much cheaper to group and sort by.
    measure_array = F.array(*[measure.cast("double") for measure in measures.values()])
    values_df = df.select(F.posexplode(measure_array).alias("number", "value"))
    summary_df = Distribution(values_df, "value", ["number"]).summary(QUARTILE_COLUMNS)
    named_df = summary_df.withColumn(
        "column_name", F.lit(list(measures))[F.col("number")]
    )
    return with_all_groups(
        named_df.drop("number"), "column_name", measures, counts=["n"]
    )


def count_non_nulls(
    df: DataFrame, group_col: str, groups: Sequence[object]
) -> DataFrame:
    """Return the data type, non-null count and row count for each expected group and column."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name != group_col}
    counts_df = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), *[F.count(name).alias(name) for name in dtypes]
    )
    column_stats = [
        record(column_name=F.lit(name), dtype=F.lit(dtype), non_null=name)
        for name, dtype in dtypes.items()
    ]
    reindexed_df = with_all_groups(
        counts_df, group_col, groups, counts=["n_rows", *dtypes]
    )
    return reindexed_df.select(group_col, F.inline(F.array(*column_stats)), "n_rows")


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the total row count, non-null count and distinct count for each column."""
    column_stats = [
        record(
            column_name=F.lit(name),
            non_null=F.count(name),
            distinct_values=F.count_distinct(name),
        )
        for name in df.columns
    ]
    counts_df = df.agg(
        F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns")
    )
    return counts_df.select("n_rows", F.inline("columns"))
