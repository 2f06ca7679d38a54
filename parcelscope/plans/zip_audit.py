"""Data quality audit of the zip coordinates used in all distance calculations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.geo import great_circle_km
from parcelscope.operators.distribution import Distribution
from parcelscope.operators.keys import count_rows_per_key
from parcelscope.operators.staging import broadcast_if_small, materialize
from parcelscope.plans.geography import geo_zip
from parcelscope.sources.marketplace import Marketplace


def audit_zips(market: Marketplace) -> DataFrame:
    """Compute each zip prefix's median point, which is robust to outliers, and distances from it.

    `shift_km` is the distance to the centroid used by the marts, `farthest_km` to the prefix's
    farthest point, and `state_km` to the median point of the prefix's most frequent state.
    """
    columns = ["zip_code_prefix", "state", "lat", "lng"]
    point_counts = materialize(
        market.geolocation.select(*[f"geolocation_{name}" for name in columns])
        .toDF("zip", *columns[1:])
        .dropna(subset=["lat", "lng"])
        .groupBy("zip", *columns[1:])
        .count()
    )
    medians = broadcast_if_small(_median_points(point_counts))

    def select_medians(level: str, prefix: str) -> DataFrame:
        level_medians = medians.filter(F.col("level") == level).drop("level")
        return level_medians.toDF(level, f"{prefix}_lat", f"{prefix}_lng")

    def km_from_median(lat_col: str, lng_col: str) -> Column:
        return great_circle_km("median_lat", "median_lng", lat_col, lng_col)

    group_cols = ["zip", "median_lat", "median_lng"]
    state_sort_key = F.when(
        F.col("state").isNotNull(), F.struct(-F.col("points"), "state")
    )
    zip_stats = (
        point_counts.join(select_medians("zip", "median"), "zip")
        .groupBy(*group_cols, "state")
        .agg(
            F.sum("count").alias("points"),
            F.max(km_from_median("lat", "lng")).alias("farthest"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("points").alias("points"),
            F.min_by("state", state_sort_key).alias("state"),
            F.max("farthest").alias("farthest"),
        )
    )
    usage_counts = count_rows_per_key(
        {
            "customer_cnt": market.customers.select("customer_zip_code_prefix"),
            "seller_cnt": market.sellers.select("seller_zip_code_prefix"),
        }
    )
    return (
        geo_zip(market.geolocation)
        .join(
            zip_stats.join(select_medians("state", "state"), "state", "left"),
            "zip",
            "left",
        )
        .join(usage_counts.withColumnRenamed("key", "zip"), "zip", "left")
        .fillna(0, ["points", "customer_cnt", "seller_cnt"])
        .select(
            "zip",
            "points",
            "state",
            *group_cols[1:],
            F.round(km_from_median("lat", "lng"), 3).alias("shift_km"),
            F.round("farthest", 3).alias("farthest_km"),
            F.round(km_from_median("state_lat", "state_lng"), 3).alias("state_km"),
            "customer_cnt",
            "seller_cnt",
        )
    )


def _median_points(point_counts: DataFrame) -> DataFrame:
    """Compute the exact median `lat` and `lng` per zip and state, keyed by `level` and `place`."""
    by_level = point_counts.unpivot(
        ["lat", "lng", "count"], ["zip", "state"], "level", "place"
    )
    by_axis = by_level.unpivot(
        ["level", "place", "count"], ["lat", "lng"], "axis", "degrees"
    )
    return (
        Distribution(by_axis, "degrees", ["level", "place", "axis"], weight="count")
        .quantiles({"median": 0.5})
        .groupBy("level", "place")
        .pivot("axis", ["lat", "lng"])
        .max("median")
    )
