"""Incremental and streaming jobs, run from empty state until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.session import new_temp_path
from parcelscope.streaming import alerts, anomalies, deadlines, live_marts, upserts


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the change feed into the orders table and return the updated table."""
    return upserts.upsert_orders(spark, folder, new_temp_path(spark, "orders"))


def fact_order_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact rows for changed orders and return the updated fact table."""
    return upserts.refresh_fact(spark, folder, new_temp_path(spark, "fact"))


def stream_monthly_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the monthly mart as orders arrive."""
    return live_marts.maintain_monthly_mart(
        spark, folder, new_temp_path(spark, "monthly")
    )


def stream_review_score_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the review score mart as reviews arrive."""
    return live_marts.maintain_review_score_mart(
        spark, folder, new_temp_path(spark, "scores")
    )


def stream_high_risk_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one flag per order whose promised delivery time ever exceeded 30 days."""
    return alerts.flag_high_risk_orders(
        spark, folder, new_temp_path(spark, "high-risk")
    )


def stream_tracking_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one tracking alert for each stage an order reaches."""
    return alerts.raise_tracking_alerts(spark, folder, new_temp_path(spark, "tracking"))


def stream_mid_distance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on mid-distance orders that reach 30 days, including those still in transit."""
    return deadlines.raise_mid_distance_alerts(
        spark, folder, new_temp_path(spark, "overdue")
    )


def delay_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect shipments slower than their route's seasonal baseline, with detection lead times."""
    return anomalies.detect_delay_anomalies(
        spark, folder, new_temp_path(spark, "anomalies")
    )
