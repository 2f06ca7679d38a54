"""Deduplicated alerts, each triggered by the earliest qualifying change to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import calendar_days_between
from parcelscope.operators.staging import materialize
from parcelscope.plans.operations import filter_long_estimates
from parcelscope.rules import CANCELED
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import APPROVAL, ARRIVAL, CARRIER, ESTIMATE, TEXT, TIME
from parcelscope.streaming.feed import (
    AVAILABLE_NOW,
    CHANGE_SEQUENCE_COLUMNS,
    EARLIEST_CHANGE,
    TriggerConfig,
    consume_updates,
)

FLAG_COLUMNS = {
    "order_id": TEXT,
    "customer_unique_id": TEXT,
    **CHANGE_SEQUENCE_COLUMNS,
    "promised_days": "int",
}
TRACKING_COLUMNS = {
    "order_id": TEXT,
    "stage": TEXT,
    **CHANGE_SEQUENCE_COLUMNS,
    "reached_at": TIME,
    "days_left": "int",
}


def flag_high_risk_orders(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Flag each order once, at its earliest change with a delivery estimate over 30 days."""
    flags = KeyedTable(spark, f"{target}/flags", FLAG_COLUMNS, ["order_id"])

    def apply_batch(updates: DataFrame, version: int) -> None:
        new_flags = materialize(
            flags.improvements(version, filter_long_estimates(updates), EARLIEST_CHANGE)
        )
        customers = Marketplace.read(spark, source).narrowed_to(new_flags).customers
        flags.apply(version, new_flags.join(customers, "customer_id", "left"))

    consume_updates(spark, source, target, apply_batch, pace)
    return flags.read().select(
        "order_id",
        "customer_unique_id",
        F.col("changed_at").alias("flagged_at"),
        "promised_days",
    )


def raise_tracking_alerts(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain one alert per order and stage: approved, shipped, arrived and canceled."""
    alerts = KeyedTable(
        spark, f"{target}/alerts", TRACKING_COLUMNS, ["order_id", "stage"]
    )

    def apply_batch(updates: DataFrame, version: int) -> None:
        alerts.apply(
            version,
            alerts.improvements(
                version, explode_reached_stages(updates), EARLIEST_CHANGE
            ),
        )

    consume_updates(spark, source, target, apply_batch, pace)
    return alerts.read().drop("changed_at")


def explode_reached_stages(updates: DataFrame) -> DataFrame:
    """Unpivot to one row per change and reached stage, with days left until estimated delivery."""
    stage_timestamps = [
        F.col(APPROVAL).alias("approved"),
        F.col(CARRIER).alias("shipped"),
        F.col(ARRIVAL).alias("arrived"),
        F.when(F.col("order_status") == CANCELED, F.col("changed_at")).alias(
            "canceled"
        ),
    ]
    return (
        updates.unpivot(
            ["order_id", *CHANGE_SEQUENCE_COLUMNS, ESTIMATE],
            stage_timestamps,
            "stage",
            "reached_at",
        )
        .filter(F.col("reached_at").isNotNull())
        .withColumn("days_left", calendar_days_between("reached_at", ESTIMATE))
        .select(*TRACKING_COLUMNS)
    )
