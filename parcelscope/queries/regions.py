"""State and city queries: rankings, map layers and hub candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import reports
from parcelscope.plans import geography, items, maps, regions, supply
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def geo_area_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centroid (mean coordinate) of each state and city."""
    return geography.area_centroids(Marketplace.read(spark, folder).geolocation)


def attach_area_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state and city centroids of each clean item's customer and seller."""
    marketplace = Marketplace.read(spark, folder)
    clean_items = items.clean_items(marketplace)
    enriched = geography.with_area_points(clean_items, marketplace.geolocation)
    return enriched.select(
        *items.ITEM_KEY, *enriched.drop(*clean_items.columns).columns
    )


def delivery_map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return map layers of volume and transit time per cohort, role and state or city."""
    return reports.map_layers(spark, folder, new_temp_path(spark, "maps"))


def city_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Compare demand and supply per city, for all items and for slow items."""
    marketplace = Marketplace.read(spark, folder)
    cities = maps.place_volumes(
        items.clean_items(marketplace), marketplace.geolocation, levels=["city"]
    )
    return maps.city_overlay(cities)


def states_by_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer states by transit time, fastest first, with box plot statistics."""
    return regions.states_by_transit(items.clean_items(Marketplace.read(spark, folder)))


def states_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer states by mean item shipping distance, farthest first."""
    return regions.states_by_distance(
        items.located_items(Marketplace.read(spark, folder))
    )


def approx_state_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and tail quantiles of transit time and distance per customer state."""
    return regions.approximate_state_quantiles(
        items.located_items(Marketplace.read(spark, folder))
    )


def distance_histogram_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build a distance histogram per customer state on shared 300 km bins, farthest state first."""
    return regions.distance_histogram_by_state(
        items.located_items(Marketplace.read(spark, folder))
    )


def distance_density_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density curve for each customer state's distance histogram."""
    return regions.distance_density_by_state(
        items.located_items(Marketplace.read(spark, folder))
    )


def fast_slow_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fastest, slowest and most remote customer states with their centroids."""
    marketplace = Marketplace.read(spark, folder)
    centroids = geography.state_points(marketplace.geolocation)
    return regions.fast_slow_states(items.located_items(marketplace), centroids)


def worst_review_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten customer states with the lowest mean review score."""
    return regions.worst_review_states(
        items.clean_orders(Marketplace.read(spark, folder))
    )


def hub_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten states with the most slow orders as regional hub candidates."""
    slow_items = items.geocoded_slow_items(Marketplace.read(spark, folder))
    return regions.hub_candidates(regions.slow_orders_by_state(slow_items))


def hub_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volume, transit time, distance and centroid of each state with slow orders."""
    marketplace = Marketplace.read(spark, folder)
    slow_order_stats = regions.slow_orders_by_state(
        items.geocoded_slow_items(marketplace)
    )
    return regions.hub_map(
        slow_order_stats, geography.state_points(marketplace.geolocation)
    )


def state_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each state's share of items sold and bought, and how it differs for slow items."""
    return supply.state_supply_demand(
        items.clean_items(Marketplace.read(spark, folder))
    )


def supply_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare shipping distance with the distance to the nearest seller, per state and category."""
    return supply.supply_gaps(items.located_items(Marketplace.read(spark, folder)))
