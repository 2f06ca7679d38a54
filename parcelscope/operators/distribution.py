"""Exact quantiles, box-plot statistics and average ranks for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. This module
pre-aggregates to value counts and splits the sorted counts into slices, so a large group is
distributed across many tasks and a very frequent value takes a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, as_column
from parcelscope.operators.ranking import SLICE
from parcelscope.operators.staging import broadcast_if_small, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_COLUMNS = (*QUARTILES, "whisker_lo", "whisker_hi", "n_outliers")

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

# A slice holds at most 2^16 distinct values, regardless of the number of shuffle partitions.
SLICE_BITS = 16


def select_observations(
    df: DataFrame, value: ColumnOrName, keep_cols: Sequence[str]
) -> DataFrame:
    """Select `keep_cols` and the measure as a double `value`, dropping rows with missing values."""
    return df.select(
        *keep_cols, as_column(value).cast("double").alias("value")
    ).dropna()


def select_weighted_observations(
    df: DataFrame, value: ColumnOrName, keep_cols: Sequence[str], weight: str | None
) -> DataFrame:
    """Apply `select_observations` with a frequency `weight` from the named column, defaulting to 1."""
    weighted_df = df.withColumn("weight", F.col(weight) if weight else F.lit(1))
    return select_observations(weighted_df, value, [*keep_cols, "weight"])


class Distribution:
    """The distribution of a measure by `group_cols`, computed from a single read of the input.

    Rows with a missing measure or grouping key are dropped, so every group has at least one value.
    `weight` names an optional column of frequency weights.
    """

    def __init__(
        self,
        df: DataFrame,
        value: ColumnOrName,
        group_cols: Sequence[str],
        weight: str | None = None,
    ) -> None:
        if not group_cols:
            raise ValueError(
                "name at least one group column; a constant column will do"
            )
        self._by = list(group_cols)
        self._counts = materialize(
            select_weighted_observations(df, value, group_cols, weight)
            .groupBy(*group_cols, "value")
            .agg(F.sum("weight").alias("weight"))
            .repartitionByRange(*group_cols, "value")
            .sortWithinPartitions(*group_cols, "value")
            .withColumn(
                SLICE, F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
            )
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return `n`, `mean` and the named quantiles for each group.

        The quantile at p is linearly interpolated at the zero-based sorted position p * (n - 1).
        Only slices containing those positions are processed.
        """
        positions = {name: (F.col("n") - 1) * p for name, p in probabilities.items()}
        start = F.col("offset")
        end = F.col("offset") + F.col("rows")
        contains_quantile = reduce(
            or_, [pos.between(start - 1, end) for pos in positions.values()]
        )
        return (
            self._positioned(self._slices().filter(contains_quantile))
            .groupBy(*self._by, "n")
            .agg(
                F.max("mean").alias("mean"),
                *[_value_at(pos).alias(name) for name, pos in positions.items()],
            )
        )

    def summary(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return n, mean, sample std, min_value, the named quantiles and max_value for each group."""
        sum_sq_dev = F.sum(F.col("weight") * F.pow(F.col("value") - F.col("mean"), 2))
        values_vary = F.min("value") < F.max("value")
        variance = F.try_divide(
            F.when(values_vary, sum_sq_dev).otherwise(0.0), F.col("n") - 1
        )
        return self._quantiles_and(
            probabilities,
            F.sqrt(variance).alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        ).select(
            *self._by, "n", "mean", "std", "min_value", *probabilities, "max_value"
        )

    def box_stats(self, *extra_aggregates: Column) -> DataFrame:
        """Return n, mean, quartiles, whiskers and the outlier count for each group.

        `extra_aggregates` may reference the `value` and `weight` columns.
        """
        return self._quantiles_and(QUARTILES, *_whisker_aggregates(), *extra_aggregates)

    def centred_ranks(self) -> DataFrame:
        """Return the average `rank` of each distinct `value` in a group, minus the group's mean rank."""
        rank = F.col("before") + (F.col("weight") - F.col("n")) / 2
        return self._positioned(self._slices()).select(
            *self._by, "value", rank.alias("rank")
        )

    def _quantiles_and(
        self, probabilities: Mapping[str, float], *aggregates: Column
    ) -> DataFrame:
        """Compute `quantiles`, then a second pass of `aggregates` that may reference them."""
        quantiles_df = broadcast_if_small(self.quantiles(probabilities))
        return (
            self._counts.join(quantiles_df, self._by)
            .groupBy(*quantiles_df.columns)
            .agg(*aggregates)
        )

    def _slices(self) -> DataFrame:
        """Return `rows` and the starting `offset` per group and slice, with the group's `n` and `mean`."""
        group_window = Window.partitionBy(*self._by)
        return (
            self._counts.groupBy(*self._by, SLICE)
            .agg(
                F.sum("weight").alias("rows"),
                F.sum(F.col("weight") * F.col("value")).alias("total"),
            )
            .withColumns(
                {
                    "offset": F.sum("rows").over(group_window.orderBy(SLICE))
                    - F.col("rows"),
                    "n": F.sum("rows").over(group_window),
                    "mean": F.sum("total").over(group_window)
                    / F.sum("rows").over(group_window),
                }
            )
        )

    def _positioned(self, slices_df: DataFrame) -> DataFrame:
        """Return the slices' value counts with `before`, the number of preceding rows in the group."""
        slice_key = [*self._by, SLICE]
        cumulative_window = (
            Window.partitionBy(*slice_key)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        rows_before = (
            F.col("offset") + F.sum("weight").over(cumulative_window) - F.col("weight")
        )
        return self._counts.join(broadcast_if_small(slices_df), slice_key).withColumn(
            "before", rows_before
        )


def score_box_stats(
    df: DataFrame, score: ColumnOrName, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `Distribution.box_stats` in a single query for a low-cardinality measure.

    Also return `rows`, each group's row count including rows with a null score.
    """
    value, weight = F.col("value"), F.col("weight")
    quartiles = F.percentile(value, list(QUARTILES.values()), weight).over(
        Window.partitionBy(*group_cols)
    )
    return (
        df.groupBy(*group_cols, as_column(score).cast("double").alias("value"))
        .agg(F.count("*").alias("rows"), F.count(score).alias("weight"))
        .withColumn("quartiles", quartiles)
        .withColumns({name: F.col("quartiles")[i] for i, name in enumerate(QUARTILES)})
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(weight).alias("n"),
            F.try_divide(F.sum(weight * value), F.sum(weight)).alias("mean"),
            *_whisker_aggregates(),
        )
    )


def _whisker_aggregates() -> list[Column]:
    """Build whisker and outlier aggregates over weighted values joined with their group's quartiles."""
    fence_margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_margin, F.col("q3") + fence_margin
    )
    return [
        F.min(F.when(is_inlier, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(is_inlier, F.col("value"))).alias("whisker_hi"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias("n_outliers"),
    ]


def _value_at(position: Column) -> Column:
    """Build an aggregate over `_positioned` rows that interpolates the value at a sorted position."""
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
