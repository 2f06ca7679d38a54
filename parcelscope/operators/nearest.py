"""Exact nearest-neighbour distance from each query point to a set of sites, without a cross join.

Sites are indexed in a hierarchical grid. The search descends from the coarsest cells to individual
sites, pruning at each level the cells that cannot contain a site closer than the best found so
far. Pruning uses the triangle inequality, so it also holds across the antimeridian and the poles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.functions.geo import EARTH_RADIUS_KM, great_circle_km
from parcelscope.operators.staging import broadcast_if_small

# Cell sizes in degrees, from the whole globe down to single sites. A cell has at most 16 subcells.
CELL_DEGREES = (math.inf, 16, 4, 1, 1 / 4, 1 / 16, 0)
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
ROUNDING_TOLERANCE_KM = 1e-3


def with_nearest_km(
    points_df: DataFrame,
    sites_df: DataFrame,
    group_cols: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add `nearest_km`, the distance from each distinct point to the nearest site in its group.

    Both inputs need `lat` and `lng`. Points whose group has no sites are dropped. The `carried`
    columns, such as per-point totals, are passed through but excluded from the deduplication key.
    """
    index_df = broadcast_if_small(_build_grid_index(sites_df, group_cols))
    point_window = Window.partitionBy(*points_df.drop(*carried).columns)
    frontier_df = _deduplicate_places(points_df, point_window).withColumns(
        {"parent": _grid_cell(math.inf), "nearest_km": F.lit(math.inf)}
    )
    is_candidate = (
        F.col("km") - F.col("radius_km") <= F.col("nearest_km") + ROUNDING_TOLERANCE_KM
    )
    for level in range(len(CELL_DEGREES) - 1):
        frontier_df = (
            frontier_df.join(
                index_df.filter(F.col("level") == level), [*group_cols, "parent"]
            )
            .withColumn("km", great_circle_km("site.lat", "site.lng", "lat", "lng"))
            # The previous level's nearest distance prunes most cells before the window.
            .filter(is_candidate)
            .withColumn("nearest_km", F.min("km").over(point_window))
            .filter(is_candidate)
            .select(*points_df.columns, F.col("cell").alias("parent"), "nearest_km")
        )
    return _deduplicate_places(frontier_df.drop("parent"), point_window)


def _deduplicate_places(df: DataFrame, point_window: WindowSpec) -> DataFrame:
    """Deduplicate query points using the same window as the search.

    Unlike `distinct`, this shares its partitioning and sort order with every level, so points are
    shuffled and sorted only once, before the cell joins fan them out.
    """
    row_number = F.row_number().over(point_window.orderBy("lat", "lng"))
    return df.withColumn("_copy", row_number).filter(F.col("_copy") == 1).drop("_copy")


def _grid_cell(degrees: float) -> Column:
    def bin_coordinate(axis: str) -> Column:
        return F.floor(F.col(axis) / degrees).cast("double") if degrees else F.col(axis)

    return record(row=bin_coordinate("lat"), column=bin_coordinate("lng"))


def _build_grid_index(sites_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each non-empty cell with its parent, a representative `site` and a bounding radius."""
    levels = [
        record(parent=_grid_cell(coarse), cell=_grid_cell(fine))
        for coarse, fine in pairwise(CELL_DEGREES)
    ]
    site = F.min(F.struct("lat", "lng"))
    max_offsets = [
        F.greatest(F.max(axis) - site[axis], site[axis] - F.min(axis))
        for axis in ("lat", "lng")
    ]
    return (
        sites_df.select(
            *group_cols,
            "lat",
            "lng",
            F.posexplode(F.array(*levels)).alias("level", "nest"),
        )
        .groupBy(*group_cols, "level", "nest.parent", "nest.cell")
        .agg(
            site.alias("site"),
            (F.hypot(*max_offsets) * KM_PER_DEGREE).alias("radius_km"),
        )
    )
