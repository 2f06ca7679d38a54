"""Zip prefix, city and state centroids, and lookup joins for geocoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import nan_as_null
from parcelscope.functions.geo import great_circle_km
from parcelscope.operators.staging import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
)

ROLES = ("customer", "seller")
AREA_LEVELS = ("state", "city")
SELLER_POINT = ("seller_zip_code_lat", "seller_zip_code_lng")
CUSTOMER_POINT = ("customer_zip_code_lat", "customer_zip_code_lng")


def _centroid_aggregates() -> tuple[Column, Column]:
    """Return mean latitude and longitude aggregates. Duplicates and outliers are included."""
    return (
        F.avg(nan_as_null("geolocation_lat")).alias("lat"),
        F.avg(nan_as_null("geolocation_lng")).alias("lng"),
    )


def geo_zip(geolocation: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        *_centroid_aggregates()
    )


def area_centroids(
    geolocation: DataFrame, levels: Sequence[str] = AREA_LEVELS
) -> DataFrame:
    """Compute one centroid per level and place. Cities with the same name are grouped together."""
    place_cols = [F.col(f"geolocation_{level}").alias(level) for level in levels]
    return (
        geolocation.unpivot(
            ["geolocation_lat", "geolocation_lng"], place_cols, "level", "place"
        )
        .filter(F.col("place").isNotNull())
        .groupBy("level", "place")
        .agg(F.count("*").alias("points"), *_centroid_aggregates())
    )


def state_points(geolocation: DataFrame) -> DataFrame:
    """Compute one centroid per state for map markers: `state`, `lat`, `lng`."""
    return area_centroids(geolocation, ["state"]).select(
        F.col("place").alias("state"), "lat", "lng"
    )


def build_zip_lookup(geolocation: DataFrame) -> DataFrame:
    """Materialize `geo_zip` as a lookup table, with a broadcast hint if it is small enough.

    It is computed once, so the seller and customer joins get identical coordinates for a prefix.
    """
    return broadcast_if_small(geo_zip(geolocation))


def with_zip_point(df: DataFrame, zip_lookup: DataFrame, role: str) -> DataFrame:
    """Add `ROLE_zip_code_lat` and `ROLE_zip_code_lng` for the customer or the seller."""
    return _with_point(
        df, zip_lookup, "zip", f"{role}_zip_code_prefix", f"{role}_zip_code"
    )


def with_distance(df: DataFrame, zip_lookup: DataFrame) -> DataFrame:
    """Add seller and customer zip centroids and `distance_km`, null if either is unknown."""
    geocoded = with_zip_point(
        with_zip_point(df, zip_lookup, "seller"), zip_lookup, "customer"
    )
    return geocoded.withColumn(
        "distance_km", great_circle_km(*SELLER_POINT, *CUSTOMER_POINT)
    )


def with_area_points(
    df: DataFrame, geolocation: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add `ROLE_LEVEL_lat` and `ROLE_LEVEL_lng` for the state and the city of each role."""
    # Check each level's size separately, so states are broadcast even if cities exceed the limit.
    centroids = materialize(area_centroids(geolocation))
    lookups = {
        level: centroids.filter(F.col("level") == level) for level in AREA_LEVELS
    }
    lookups = {
        level: F.broadcast(x) if fits_broadcast(x) else x
        for level, x in lookups.items()
    }
    for role in roles:
        for level in AREA_LEVELS:
            area_col = f"{role}_{level}"
            df = _with_point(df, lookups[level], "place", area_col, area_col)
    return df


def _with_point(
    df: DataFrame, lookup: DataFrame, lookup_key: str, join_key: str, prefix: str
) -> DataFrame:
    coordinate_cols = [f"{prefix}_lat", f"{prefix}_lng"]
    renamed = lookup.select(lookup_key, "lat", "lng").toDF(join_key, *coordinate_cols)
    return df.join(renamed, join_key, "left").select(*df.columns, *coordinate_cols)
