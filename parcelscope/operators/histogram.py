"""Equal-width histograms of a non-negative measure, starting at 0 and including empty bins.

Window functions run over the aggregated counts, which have one row per bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.bins import bin_by_width
from parcelscope.operators.frames import fill_gaps


def right_closed_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str], width: int
) -> DataFrame:
    """Return the row count `n` per group and bin (`lo`, `hi`], up to the group's maximum value."""
    counts_df = (
        df.select(*group_cols, (bin_by_width(value_col, width) - 1).alias("bin"))
        .groupBy(*group_cols, "bin")
        .agg(F.count("bin").alias("n"))
        .filter(F.col("n") > 0)
    )
    return _with_empty_bins(counts_df, group_cols, F.lit(width))


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str], width: Column
) -> DataFrame:
    """Return the row count `n` per group and bin [`lo`, `hi`). The last bin includes `hi`.

    `width` may vary by group. Groups with no positive values are omitted.
    """
    last_bin = (
        F.ceil(F.max("largest").over(Window.partitionBy(*group_cols)) / width) - 1
    )
    counts_df = (
        df.groupBy(*group_cols, F.floor(F.col(value_col) / width).alias("bin"))
        .agg(F.count(value_col).alias("n"), F.max(value_col).alias("largest"))
        .filter(F.col("n") > 0)
        .withColumn("bin", F.least("bin", last_bin))
        .filter(F.col("bin") >= 0)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return _with_empty_bins(counts_df, group_cols, width)


def bin_edges(width: Column) -> tuple[Column, Column]:
    """Return the `lo` and `hi` edges for the zero-based `bin` column."""
    lo = F.col("bin") * width
    return lo.cast("int").alias("lo"), (lo + width).cast("int").alias("hi")


def _with_empty_bins(
    counts_df: DataFrame, group_cols: Sequence[str], width: Column
) -> DataFrame:
    return fill_gaps(counts_df, group_cols, "bin", start=0).select(
        *group_cols, *bin_edges(width), "n"
    )
