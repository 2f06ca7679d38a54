"""Delivery map layers: item volume and transit time per state and city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.functions.times import mean_days
from parcelscope.operators.staging import materialize
from parcelscope.plans.geography import AREA_LEVELS, ROLES, area_centroids
from parcelscope.plans.items import explode_cohorts

LAYER_KEYS = ["cohort", "role", "level"]

# Number of items per unit of marker area.
ITEMS_PER_MARKER_UNIT = 50


def place_volumes(
    clean_items: DataFrame,
    geolocation: DataFrame,
    roles: Sequence[str] = ROLES,
    levels: Sequence[str] = AREA_LEVELS,
) -> DataFrame:
    """Compute item count, mean transit time and a hover label per layer and geocoded place."""
    place_structs = [
        record(role=F.lit(role), level=F.lit(level), place=f"{role}_{level}")
        for role in roles
        for level in levels
    ]
    volumes = (
        explode_cohorts(clean_items)
        .select("cohort", "transit", F.inline(F.array(*place_structs)))
        .groupBy(*LAYER_KEYS, "place")
        .agg(F.count("*").alias("item_cnt"), mean_days("transit").alias("avg_transit"))
    )
    centroids = area_centroids(geolocation, levels).dropna(subset=["lat", "lng"])
    return volumes.join(centroids, ["level", "place"]).select(
        *LAYER_KEYS,
        "place",
        "lat",
        "lng",
        "item_cnt",
        "avg_transit",
        _hover_label().alias("label"),
    )


def _hover_label() -> Column:
    transit = F.bround("avg_transit", 1).cast("decimal(18,1)").cast("string")
    return F.format_string(
        "%s :%s | transit: %s | order: %d", "level", "place", transit, "item_cnt"
    )


def colour_ranges(volumes: DataFrame) -> DataFrame:
    """Compute the transit time bounds of each layer's colour scale.

    The upper bound is the mean across places, so a few slow outliers do not dominate the scale.
    """
    return volumes.groupBy(*LAYER_KEYS).agg(
        F.min("avg_transit").alias("cmin"), F.avg("avg_transit").alias("cmax")
    )


def with_layer_scale(volumes: DataFrame) -> DataFrame:
    """Add each marker's size and its layer's colour range."""
    volumes = materialize(volumes)
    marker_size = (F.col("item_cnt") / ITEMS_PER_MARKER_UNIT).alias("size")
    # Safe to broadcast: at most eight rows (two cohorts x two roles x two levels).
    with_ranges = volumes.join(F.broadcast(colour_ranges(volumes)), LAYER_KEYS)
    return with_ranges.select(
        *volumes.drop("label").columns, marker_size, "cmin", "cmax", "label"
    )


def city_overlay(volumes: DataFrame) -> DataFrame:
    """Compare counts and mean transit times of items bought and sold, per cohort and city."""

    def aggregate_role(role: str, prefix: str) -> tuple[Column, Column]:
        matches_role = F.col("role") == role
        return (
            F.sum(F.when(matches_role, F.col("item_cnt")).otherwise(0)).alias(
                f"{prefix}_items"
            ),
            F.max(F.when(matches_role, F.col("avg_transit"))).alias(
                f"{prefix}_transit"
            ),
        )

    return (
        volumes.filter(F.col("level") == "city")
        .groupBy("cohort", F.col("place").alias("city"), "lat", "lng")
        .agg(*aggregate_role("customer", "bought"), *aggregate_role("seller", "sold"))
    )
