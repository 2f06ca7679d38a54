"""Alerts for mid-distance orders that reach the 30-day threshold, even without further updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import days_between
from parcelscope.models.transit_norms import slow_threshold_time
from parcelscope.operators.frames import union_by_name
from parcelscope.operators.staging import materialize
from parcelscope.plans.fact import is_shipped, shipments
from parcelscope.plans.geography import build_zip_lookup
from parcelscope.rules import MID_BAND_KM
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import ARRIVAL, ORDER_COLUMNS, PURCHASE, TEXT, TIME
from parcelscope.streaming.feed import (
    AVAILABLE_NOW,
    CHANGE_SEQUENCE_COLUMNS,
    LATEST_CHANGE,
    FeedClock,
    TriggerConfig,
    consume_updates,
)

MONITORED_COLUMNS = {"distance_km": "double", PURCHASE: TIME, ARRIVAL: TIME}


def raise_mid_distance_alerts(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Alert on mid-distance orders, delivered or in transit, that take 30+ days from purchase.

    Each batch reads only its orders' buckets and the shipments still under the threshold, not the
    full history. Elapsed days for open alerts are derived from the feed's event time, not stored.
    """

    def make_order_table(name: str, columns: dict[str, str]) -> KeyedTable:
        return KeyedTable(
            spark, f"{target}/{name}", {"order_id": TEXT, **columns}, ["order_id"]
        )

    applied_changes = make_order_table("applied_changes", CHANGE_SEQUENCE_COLUMNS)
    clock = FeedClock(spark, target)
    in_transit = make_order_table("on_the_road", MONITORED_COLUMNS)
    alerts = make_order_table("alerts", MONITORED_COLUMNS)
    zip_lookup = build_zip_lookup(Marketplace.read(spark, source).geolocation)
    is_open = F.isnull(ARRIVAL)

    def apply_batch(updates: DataFrame, version: int) -> None:
        latest = materialize(
            applied_changes.improvements(version, updates, LATEST_CHANGE)
        )
        applied_changes.apply(version, latest)
        clock.advance(updates, version)

        orders = latest.filter(is_shipped()).select(*ORDER_COLUMNS)
        shipped = shipments(
            Marketplace.read(spark, source).narrowed_to(orders), zip_lookup
        )
        changed = shipped.filter(F.col("distance_km").between(*MID_BAND_KM)).select(
            *alerts.columns
        )
        unchanged = in_transit.read(before=version).join(
            latest, "order_id", "left_anti"
        )
        is_due = clock.arrival_or_now() >= slow_threshold_time()
        evaluated = materialize(
            union_by_name([changed, unchanged.filter(is_due)]).withColumn(
                "is_due", is_due
            )
        )
        alerts.apply(version, evaluated.filter("is_due"), clearing=latest)
        affected_ids = union_by_name([latest, evaluated]).select("order_id").distinct()
        in_transit.apply(
            version, evaluated.filter(is_open & ~F.col("is_due")), clearing=affected_ids
        )

    consume_updates(spark, source, target, apply_batch, pace)
    elapsed_days = days_between(PURCHASE, clock.arrival_or_now()).alias("elapsed_days")
    return alerts.read().select(
        "order_id", "distance_km", elapsed_days, is_open.alias("is_open")
    )
