"""Queries for the delivery study, which relates delivery time to review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import reports
from parcelscope.plans import items, satisfaction
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def delivery_satisfaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full study, write its results and return one row of summary metrics."""
    return reports.satisfaction_report(
        spark, folder, new_temp_path(spark, "satisfaction")
    )


def item_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Join seven source tables into one row per item, with review, durations and value."""
    return items.item_wide(Marketplace.read(spark, folder))


def clean_delivered_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered items in the study period with valid milestones, flagging slow ones."""
    return items.clean_items(Marketplace.read(spark, folder)).select(
        *items.CLEAN_ITEM_COLUMNS
    )


def order_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per study order with its main category, value, lateness and delivery bin."""
    return items.order_wide(Marketplace.read(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each column's type and non-null count, for all clean items and for slow ones."""
    marketplace = Marketplace.read(spark, folder)
    return satisfaction.profile_columns(
        items.clean_items(marketplace), marketplace.geolocation
    )


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each clean item measure."""
    return satisfaction.describe_items(
        items.clean_items(Marketplace.read(spark, folder))
    )


def duration_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean delay, delivery, transit and preparation time of all items before cleaning."""
    return satisfaction.duration_means(item_wide(spark, folder))


def duration_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate delay, delivery and transit time densities before cleaning, including long tails."""
    orders = items.orders_with_item_count(Marketplace.read(spark, folder))
    return satisfaction.duration_density(orders, weight="item_cnt")


def approx_duration_density(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the duration densities for plotting, at little cost beyond the scan."""
    return satisfaction.approximate_duration_density(item_wide(spark, folder))


def stage_means_by_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean time per delivery stage and review score, to show which stages differ."""
    return satisfaction.stage_means_by_review(
        items.clean_items(Marketplace.read(spark, folder))
    )


def review_by_delivery_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and box plot statistics of review scores per delivery-time bin."""
    return satisfaction.review_by_delivery_bin(
        items.clean_orders(Marketplace.read(spark, folder))
    )


def late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of study orders that arrived after their estimated delivery date."""
    return satisfaction.late_share(items.clean_orders(Marketplace.read(spark, folder)))


def late_vs_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compare late and on-time orders by share, mean review score and mean delivery time."""
    return satisfaction.late_vs_on_time(
        items.clean_orders(Marketplace.read(spark, folder))
    )


def transit_density_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transit time densities for late and on-time orders."""
    orders = items.clean_orders(Marketplace.read(spark, folder))
    return satisfaction.transit_density_by_lateness(orders)
