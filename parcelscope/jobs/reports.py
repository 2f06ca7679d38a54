"""Jobs that write the tables behind the delivery reports and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.staging import materialize
from parcelscope.plans import (
    dashboard,
    distance,
    items,
    maps,
    operations,
    quality,
    reach,
    regions,
    rfm,
    satisfaction,
)
from parcelscope.plans.fact import geocoded_order_outcomes, order_outcomes
from parcelscope.plans.geography import state_points, with_distance, build_zip_lookup
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.marketplace import Marketplace


def satisfaction_report(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Analyze delivery time against review scores and return the headline metrics."""
    folder = TableFolder(spark, target)
    wide_items = folder.write(
        "item_wide", items.item_wide(Marketplace.read(spark, source))
    )
    clean_items = items.clean_delivered(wide_items, period)
    tables = folder.build_all(
        {
            "duration_means": lambda: satisfaction.duration_means(wide_items),
            "duration_density": lambda: satisfaction.duration_density(wide_items),
            "clean_items": lambda: clean_items.select(*items.CLEAN_ITEM_COLUMNS),
            "order_wide": lambda: items.aggregate_to_orders(clean_items),
            "column_summary": lambda: satisfaction.describe_items(clean_items),
            "stage_means_by_review": lambda: satisfaction.stage_means_by_review(
                clean_items
            ),
        }
    )
    orders = tables["order_wide"]
    results = folder.build_all(
        {
            "review_by_delivery_bin": lambda: satisfaction.review_by_delivery_bin(
                orders
            ),
            "late_vs_on_time": lambda: satisfaction.late_vs_on_time(orders),
            "transit_density": lambda: satisfaction.transit_density_by_lateness(orders),
            "headlines": lambda: satisfaction.headline_metrics(
                wide_items, tables["clean_items"], orders
            ),
        }
    )
    return results["headlines"]


def distance_report(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Analyze distance against delay and return a comparison of all items and slow items."""
    market = Marketplace.read(spark, source)
    folder = TableFolder(spark, target)
    item_distances = distance.item_distance(
        items.located_items(market, period), "customer_state", "transit", "is_slow"
    )
    distances = folder.write("item_distance", item_distances)
    hubs = regions.hub_candidates(
        regions.slow_orders_by_state(distances.filter(F.col("is_slow") == 1))
    )
    tables = folder.build_all(
        {
            "box_stats": lambda: distance.distance_box_stats(distances),
            "bin_counts": lambda: distance.distance_bin_counts(distances),
            "shares": lambda: distance.distance_share(distances),
            "histogram": lambda: distance.distance_histogram(distances),
            "histogram_by_state": lambda: regions.distance_histogram_by_state(
                distances
            ),
            "transit_by_distance": lambda: distance.transit_by_distance(distances),
            "pearson": lambda: distance.pearson_distance_transit(distances),
            "spearman": lambda: distance.spearman_distance_transit(distances),
            "hub_candidates": lambda: regions.hub_map(
                hubs, state_points(market.geolocation)
            ),
        }
    )
    comparison = distance.compare_cohorts(
        tables["shares"], tables["box_stats"], tables["bin_counts"]
    )
    return folder.write("cohort_comparison", comparison)


def map_layers(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Write the map data partitioned by layer, and the two city layers partitioned by cohort."""
    market = Marketplace.read(spark, source)
    folder = TableFolder(spark, target)
    volumes = maps.place_volumes(items.clean_items(market, period), market.geolocation)
    layers = folder.write(
        "layers", maps.with_layer_scale(volumes), partition_by=maps.LAYER_KEYS
    )
    folder.write(
        "city_layers", layers.filter(F.col("level") == "city"), partition_by=["cohort"]
    )
    return layers


def dashboard_extract(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Publish the dashboard measures for every combination of month, state and review score."""
    fact = order_outcomes(Marketplace.read(spark, source), period)
    return TableFolder(spark, target).write(
        "dashboard_extract", dashboard.build_extract(fact)
    )


def state_sketches(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Write monthly buyer and seller sketches and estimate distinct counts from them."""
    sketches = reach.monthly_sketches(Marketplace.read(spark, source), period)
    return reach.estimate_state_counts(
        TableFolder(spark, target).write("monthly_sketches", sketches)
    )


def attrition_report(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Write the items dropped from the delivery analysis, with reasons, and return a summary."""
    labeled = materialize(
        quality.items_with_drop_reason(Marketplace.read(spark, source), period)
    )
    TableFolder(spark, target).write(
        "dropped_items", labeled.filter(F.col("reason") != quality.KEPT)
    )
    return quality.summarize_attrition(labeled)


def action_plan(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Write the operational work lists and the buyer audiences, partitioned by action."""
    market = Marketplace.read(spark, source)
    folder = TableFolder(spark, target)
    zip_lookup = build_zip_lookup(market.geolocation)
    clean_items = items.clean_items(market, period)
    orders = materialize(geocoded_order_outcomes(market, period, zip_lookup))
    item_distances = with_distance(clean_items, zip_lookup)
    high_risk_orders = operations.high_risk_orders(market.orders, market.customers)
    tables = folder.build_all(
        {
            "fast_delivery_segments": lambda: operations.fast_delivery_segments(
                clean_items
            ),
            "high_risk_orders": lambda: high_risk_orders,
            "route_estimates": lambda: operations.route_delivery_estimates(orders),
            "mid_distance_exceptions": lambda: operations.mid_distance_exceptions(
                item_distances
            ),
            "buyers": lambda: rfm.dim_customer_rfm(orders, period.last_day),
        }
    )
    audiences = operations.action_audiences(
        orders, tables["route_estimates"], tables["buyers"]
    )
    return folder.write("audiences", audiences, partition_by=["action"])
