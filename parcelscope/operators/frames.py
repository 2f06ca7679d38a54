"""DataFrame helpers for building report tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import struct_array_literal


def create_literal_frame(
    spark: SparkSession, records: Iterable[Mapping[str, object]], fields: str
) -> DataFrame:
    """Create a small DataFrame from literals without Python workers. `fields` is a DDL schema."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(struct_array_literal(records, fields))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_frames(*single_row_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned_df = union_by_name(single_row_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def with_all_groups(
    summary_df: DataFrame,
    key: str,
    groups: Iterable[object],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Reindex a summary to one row per expected group, filling nulls in the `counts` columns with 0."""
    fields = f"{key} {summary_df.schema[key].dataType.simpleString()}"
    groups_df = create_literal_frame(
        summary_df.sparkSession, [{key: group} for group in groups], fields
    )
    reindexed_df = groups_df.join(summary_df, key, "left")
    return reindexed_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in counts}
    )


def fill_gaps(
    counts: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    start: int | None = None,
) -> DataFrame:
    """Add a zero-filled row for each integer missing from `index_col` within a group.

    Indices run from `start` (default: the group's minimum) to the group's maximum. There is one
    row per group and index, such as a bin or a month, so the window is small.
    """
    measure_cols = [
        name for name in counts.columns if name not in (*group_cols, index_col)
    ]
    observed_index = F.col("_filled")
    gap_start = (
        F.lag(observed_index).over(
            Window.partitionBy(*group_cols).orderBy(observed_index)
        )
        + 1
    )
    first_index = observed_index if start is None else F.lit(start)
    is_observed = F.col(index_col) == observed_index
    return (
        counts.withColumnRenamed(index_col, "_filled")
        .withColumn("_from", F.coalesce(gap_start, first_index))
        .withColumn(index_col, F.explode(F.sequence("_from", observed_index)))
        .withColumns(
            {
                name: F.when(is_observed, F.col(name)).otherwise(0)
                for name in measure_cols
            }
        )
        .select(*counts.columns)
    )
