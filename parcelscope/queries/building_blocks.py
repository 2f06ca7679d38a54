"""Intermediate transformations exposed as queries, for tracing how a metric is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.plans import (
    distance,
    fact,
    geography,
    items,
    maps,
    marts,
    rfm,
    satisfaction,
    source_checks,
)
from parcelscope.session import new_temp_path
from parcelscope.sources import conversion, csv_fields
from parcelscope.sources.folder import PREVIEW_ROWS, TableFolder
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import ORDER_TIMES


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read each source table by name and return row, non-null and distinct counts per column."""
    return source_checks.profile_source_columns(Marketplace.read(spark, folder))


def write_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order fact table partitioned by purchase month and read it back."""
    fact_order = fact.fact_order(Marketplace.read(spark, folder))
    target = TableFolder(spark, new_temp_path(spark, "marts"))
    return target.write("fact_order", fact_order, partition_by=["order_ym"])


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 rows of the order fact table, sorted by order ID."""
    return (
        fact.fact_order(Marketplace.read(spark, folder))
        .orderBy("order_id")
        .limit(PREVIEW_ROWS)
    )


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed values of each milestone timestamp in the orders export."""
    raw_orders = csv_fields.read_exports(spark, folder, ["market_orders"])[
        "market_orders"
    ]
    return conversion.parse_order_timestamps(raw_orders)


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders purchased in the observation period."""
    return fact.orders_in_period(Marketplace.read(spark, folder).orders)


def order_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stage durations used in the marts for all orders, with no date filter."""
    return fact.with_stage_durations(Marketplace.read(spark, folder).orders).drop(
        *ORDER_TIMES
    )


def order_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the month and flags used in the marts for all orders, with no date filter."""
    return fact.with_order_flags(Marketplace.read(spark, folder).orders).drop(
        *ORDER_TIMES
    )


def order_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's value, maximum distance and most expensive item's seller state."""
    market = Marketplace.read(spark, folder)
    zip_lookup = geography.build_zip_lookup(market.geolocation)
    return fact.order_item_rollup(fact.order_items_geo(market, zip_lookup))


def review_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum review score per order, as used in the marts."""
    return fact.max_review_per_order(Marketplace.read(spark, folder).reviews)


def review_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean review score per order, as used in the delivery analysis."""
    return items.mean_review_per_order(Marketplace.read(spark, folder).reviews)


def state_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return every state with an active customer or seller."""
    market = Marketplace.read(spark, folder)
    return marts.state_universe(
        fact.active_customers(market), fact.active_sellers(market)
    )


def _buyer_history(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.buyer_history(fact.order_outcomes(Marketplace.read(spark, folder)))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's recency, frequency, mean review score and mean delivery time."""
    return _buyer_history(spark, folder).drop("monetary")


def first_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value of each buyer's first delivered order."""
    return _buyer_history(spark, folder).select(rfm.CUSTOMER_KEY, "monetary")


def decile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each buyer's exact recency and monetary deciles."""
    buyers = _buyer_history(spark, folder).select(
        rfm.CUSTOMER_KEY, "recency", "monetary"
    )
    return rfm.with_decile_scores(buyers)


def item_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four duration measures and the value of each item, before cleaning."""
    wide_items = items.item_wide(Marketplace.read(spark, folder))
    return wide_items.select(*items.ITEM_KEY, *items.DURATIONS, "item_value")


def clean_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Return all columns of the items that pass the cleaning filters."""
    return items.clean_items(Marketplace.read(spark, folder))


def slow_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean items that took 30 days or more from purchase to delivery."""
    return items.slow_items(Marketplace.read(spark, folder))


def flag_late(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delay and late flag of each clean order."""
    orders = items.clean_orders(Marketplace.read(spark, folder))
    return orders.select("order_id", "delay", "is_late")


def bin_by_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean order's delivery time with its bin number and label."""
    orders = items.clean_orders(Marketplace.read(spark, folder))
    binned_orders = orders.select(
        "order_id", "deliver", F.col("deliver_bin").alias("bin")
    )
    labelled_orders = binned_orders.join(
        satisfaction.delivery_bins(spark), "bin", "left"
    )
    return labelled_orders.select(*binned_orders.columns, "label")


def main_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean order's top category by item count, breaking ties by highest value."""
    return items.order_wide(Marketplace.read(spark, folder)).select(
        "order_id", "main_category"
    )


def first_item_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the representative item and its seller for each clean order."""
    return items.order_wide(Marketplace.read(spark, folder)).select(
        *items.ITEM_KEY, "seller_id"
    )


def state_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centroid of each state's address coordinates, used as its map marker."""
    return geography.state_points(Marketplace.read(spark, folder).geolocation)


def attach_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean item with its seller and customer zip centroids."""
    geocoded_items = items.located_items(Marketplace.read(spark, folder))
    return geocoded_items.select(
        *items.ITEM_KEY, *geography.SELLER_POINT, *geography.CUSTOMER_POINT
    )


def bin_by_width(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean item's distance with the number and edges of its 250 km bin."""
    geocoded_items = items.located_items(Marketplace.read(spark, folder))
    return distance.with_transit_bin(
        geocoded_items.select(*items.ITEM_KEY, "distance_km")
    )


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of each duration and distance, for all items and slow items."""
    return distance.cohort_box_stats(
        items.located_items(Marketplace.read(spark, folder))
    )


def _place_volumes(spark: SparkSession, folder: str, *roles: str) -> DataFrame:
    market = Marketplace.read(spark, folder)
    return maps.place_volumes(items.clean_items(market), market.geolocation, roles)


def customer_geo_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count and mean transit per customer state and city, for all and slow items."""
    return _place_volumes(spark, folder, "customer").drop("role")


def seller_geo_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count and mean transit per seller state and city, for all and slow items."""
    return _place_volumes(spark, folder, "seller").drop("role")


def layer_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lower and upper bounds of each map layer's colour scale."""
    return maps.colour_ranges(_place_volumes(spark, folder, *geography.ROLES))
