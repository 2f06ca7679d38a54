"""Operational reports for the logistics and marketing teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import reports
from parcelscope.plans import backlog, items, operations
from parcelscope.plans.fact import order_outcomes, placed_orders
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def high_risk_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with a delivery estimate over 30 days, so buyers can be kept informed."""
    market = Marketplace.read(spark, folder)
    return operations.high_risk_orders(market.orders, market.customers)


def mid_distance_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return slow mid-distance orders, where distance does not explain the delay."""
    return operations.mid_distance_exceptions(
        items.located_items(Marketplace.read(spark, folder))
    )


def seller_delay_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize preparation vs. transit time, late orders and review scores per seller."""
    return operations.seller_delay_scorecard(
        items.clean_items(Marketplace.read(spark, folder))
    )


def route_delivery_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 90th percentile delivery estimate for each pair of states."""
    return operations.route_delivery_estimates(
        order_outcomes(Marketplace.read(spark, folder))
    )


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order count, item count and value per product category."""
    return operations.category_summary(items.item_wide(Marketplace.read(spark, folder)))


def fast_delivery_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by delivery speed per state to show where to advertise fast delivery."""
    return operations.fast_delivery_segments(
        items.clean_items(Marketplace.read(spark, folder))
    )


def daily_stage_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open and overdue orders per delivery stage, day and customer state."""
    return backlog.daily_stage_backlog(placed_orders(Marketplace.read(spark, folder)))


def marketing_action_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return buyer audiences for fast delivery offers, delay alerts and follow-up."""
    return reports.action_plan(spark, folder, new_temp_path(spark, "actions"))
