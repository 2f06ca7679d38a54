"""Metrics for the satisfaction and delivery dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import reports
from parcelscope.plans import dashboard, marts
from parcelscope.plans.fact import fact_order, order_outcomes
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return dashboard metrics for each combination of month, state and review score."""
    return reports.dashboard_extract(spark, folder, new_temp_path(spark, "dashboard"))


def canceled_value_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each review score's share of cancelled order value."""
    orders = order_outcomes(Marketplace.read(spark, folder))
    return dashboard.canceled_value_share(marts.agg_review_score(orders))


def stage_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Split the one-star vs. five-star delivery time gap into transit and preparation."""
    return dashboard.stage_gap(order_outcomes(Marketplace.read(spark, folder)))


def review_extremes_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cancellation rate and delivery time of one-star and five-star orders."""
    return dashboard.review_extremes_ratio(
        order_outcomes(Marketplace.read(spark, folder))
    )


def monthly_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in delivery time and review score after the slowest month."""
    orders = order_outcomes(Marketplace.read(spark, folder))
    return dashboard.monthly_recovery(marts.agg_monthly(orders))


def distance_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize delivery time and review scores for the near, mid and long distance tiers."""
    return dashboard.distance_tier_summary(fact_order(Marketplace.read(spark, folder)))


def state_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order volume and the late and prolonged delivery rates per customer state."""
    return dashboard.state_late_rate(order_outcomes(Marketplace.read(spark, folder)))


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total and per-order payment amounts for each customer state."""
    market = Marketplace.read(spark, folder)
    return dashboard.payment_summary(order_outcomes(market), market.payments)


def approval_time_by_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payment approval time per review score and its share of the delivery time gap."""
    return dashboard.approval_time_by_review(
        order_outcomes(Marketplace.read(spark, folder))
    )
