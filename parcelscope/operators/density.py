"""Gaussian kernel density estimation by group, using Scott's bandwidth std * n^(-1/5).

Rows are pre-aggregated into weighted points. Each point's kernel is evaluated at the grid
positions within the cutoff, and Spark sums the results map-side. The bandwidth shrinks as the
data grows, so on large inputs each point contributes to only a few positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName
from parcelscope.operators.distribution import (
    select_observations,
    select_weighted_observations,
)
from parcelscope.operators.frames import fill_gaps
from parcelscope.operators.staging import broadcast_if_small, materialize

GRID_POINTS = 200

# At 14 bandwidths the kernel is under 1e-42 of its peak. The total truncation error is far less
# than the rounding error of the smallest density that can be reported.
KERNEL_CUTOFF = 14

# Replacing a cell's values with their mean gives a relative kernel error at z bandwidths of at
# most (z^2 - 1) / (8 * 64^2). That is under 0.2% up to z = 8, where the kernel is 1e-14 of its peak.
CELLS_PER_BANDWIDTH = 64


def kernel_density(
    df: DataFrame,
    value: ColumnOrName,
    group_cols: Sequence[str],
    *,
    margin: float,
    weight: str | None = None,
) -> DataFrame:
    """Return `x`, its `density` and the group size `n` for each group and grid index `i`.

    The grid extends `margin` bandwidths beyond the minimum and maximum. Missing values are
    ignored, and groups with fewer than two distinct values are omitted. `weight` names an
    optional column of frequency weights.
    """
    counts_df = materialize(
        select_weighted_observations(df, value, group_cols, weight)
        .groupBy(*group_cols, F.col("value").alias("centre"))
        .agg(F.sum("weight").alias("weight"))
    )
    centre = F.col("centre")
    points_df = counts_df.withColumns(
        {"variance": F.lit(0.0), "low": centre, "high": centre}
    )
    return _evaluate_density(
        points_df, _compute_group_stats(points_df, group_cols), group_cols, margin
    )


def binned_kernel_density(
    df: DataFrame,
    value: ColumnOrName,
    group_cols: Sequence[str],
    *,
    margin: float,
    cell_width: float,
) -> DataFrame:
    """Approximate `kernel_density` on the same grid, to within 0.2% of each curve's peak.

    Values are binned into cells before the shuffle, so the cost after the scan depends on the
    value range rather than the row count. If `cell_width` is too coarse for the bandwidth, the
    input is scanned a second time with finer cells.
    """
    values_df = select_observations(df, value, group_cols)
    points_df = _bin_weighted_points(
        values_df, group_cols, F.rint(F.col("value") / cell_width)
    )
    stats_df = _compute_group_stats(points_df, group_cols)
    max_cell_width = stats_df.agg(F.min("bandwidth") / CELLS_PER_BANDWIDTH).first()[0]
    if max_cell_width is not None and max_cell_width < cell_width:
        points_df = _bin_weighted_points(
            values_df, group_cols, F.rint(F.col("value") / max_cell_width)
        )
    return _evaluate_density(points_df, stats_df, group_cols, margin)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below `threshold` with zero to truncate a curve's tails."""
    return F.when(value < threshold, 0.0).otherwise(value)


def _bin_weighted_points(
    values_df: DataFrame, group_cols: Sequence[str], cell: Column
) -> DataFrame:
    """Aggregate to one point per group and cell, keeping the moments needed for exact group variance."""
    return materialize(
        values_df.groupBy(*group_cols, cell.alias("cell"))
        .agg(
            F.count("*").alias("weight"),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .drop("cell")
    )


def _compute_group_stats(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, minimum, maximum and bandwidth of each non-constant group."""
    weight = F.col("weight")
    centre = F.col("centre")
    n = F.col("n")
    means_df = points_df.groupBy(*group_cols).agg(
        (F.sum(weight * centre) / F.sum(weight)).alias("mean")
    )
    sum_sq_dev = F.sum(weight * (F.col("variance") + F.pow(centre - F.col("mean"), 2)))
    return broadcast_if_small(
        points_df.join(broadcast_if_small(means_df), list(group_cols))
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("n"),
            sum_sq_dev.alias("scatter"),
            F.min("low").alias("smallest"),
            F.max("high").alias("largest"),
        )
        .filter(F.col("smallest") < F.col("largest"))
        .withColumn("bandwidth", F.sqrt(F.col("scatter") / (n - 1)) * F.pow(n, -0.2))
    )


def _evaluate_density(
    points_df: DataFrame, stats_df: DataFrame, group_cols: Sequence[str], margin: float
) -> DataFrame:
    if not 0 <= margin <= KERNEL_CUTOFF:
        raise ValueError(f"the margin must be between 0 and {KERNEL_CUTOFF} bandwidths")
    last_index = GRID_POINTS - 1
    bandwidth = F.col("bandwidth")
    centre = F.col("centre")
    start = F.col("smallest") - margin * bandwidth
    step = (F.col("largest") + margin * bandwidth - start) / last_index
    x = start + F.col("i") * step
    indices_within_cutoff = F.sequence(
        F.greatest(
            F.floor((centre - KERNEL_CUTOFF * bandwidth - start) / step), F.lit(0)
        ),
        F.least(
            F.ceil((centre + KERNEL_CUTOFF * bandwidth - start) / step),
            F.lit(last_index),
        ),
    )
    kernel = F.exp(-F.pow((x - centre) / bandwidth, 2) / 2)
    kernel_sums_df = (
        points_df.join(stats_df, list(group_cols))
        .withColumn("i", F.explode(indices_within_cutoff))
        .groupBy(*group_cols, F.col("i").cast("int").alias("i"))
        .agg(F.sum(F.col("weight") * kernel).alias("kernels"))
    )
    density = F.col("kernels") / (F.col("n") * bandwidth * math.sqrt(math.tau))
    return (
        fill_gaps(kernel_sums_df, group_cols, "i")
        .join(stats_df, list(group_cols))
        .select(*group_cols, "i", x.alias("x"), density.alias("density"), "n")
    )
