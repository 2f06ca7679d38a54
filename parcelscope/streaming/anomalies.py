"""Streaming anomaly alerts for shipments that exceed their historical transit time baseline.

Baselines are derived from counts per route and month that each batch increments and decrements.
Late-reported deliveries therefore correct them, and the result is independent of ingestion order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.times import days_between
from parcelscope.models import transit_norms
from parcelscope.models.transit_norms import (
    COUNT_KEYS,
    BASELINE_COLUMNS,
    transit_counts,
)
from parcelscope.operators.frames import union_by_name
from parcelscope.operators.staging import broadcast_if_small, materialize
from parcelscope.plans.fact import is_shipped, shipments
from parcelscope.plans.geography import build_zip_lookup
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import (
    ARRIVAL,
    CARRIER,
    ORDER_COLUMNS,
    PURCHASE,
    TEXT,
    TIME,
)
from parcelscope.streaming.feed import (
    AVAILABLE_NOW,
    CHANGE_SEQUENCE_COLUMNS,
    INITIAL_VERSION,
    LATEST_CHANGE,
    FeedClock,
    TriggerConfig,
    consume_updates,
)

log = logging.getLogger(__name__)

ROUTE_COLUMNS = {"seller_state": TEXT, "customer_state": TEXT, "distance_km": "double"}
SHIPMENT_COLUMNS = {
    "order_id": TEXT,
    "order_status": TEXT,
    **dict.fromkeys([PURCHASE, CARRIER, ARRIVAL], TIME),
    **ROUTE_COLUMNS,
    **CHANGE_SEQUENCE_COLUMNS,
}
ALERT_COLUMNS = {
    "order_id": TEXT,
    **ROUTE_COLUMNS,
    "season": "int",
    **BASELINE_COLUMNS,
    "reason": TEXT,
    "flagged_at": TIME,
    "transit_days": "double",
    "lead_days": "double",
    "is_open": "boolean",
}


def detect_delay_anomalies(
    spark: SparkSession,
    source: str,
    target: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    parent_weight: float = transit_norms.PARENT_WEIGHT,
) -> DataFrame:
    """Alert on shipments in the feed that exceed their route's seasonal transit time baseline.

    A baseline uses only deliveries completed before the month of the carrier handover. Alerts are
    early warnings, so they fire `lead_days` before the order's 30-day threshold or not at all. A
    shipment without a baseline is still flagged as the threshold nears. Each batch writes alerts
    for in-transit shipments to `open_alerts`; the result also includes delivered shipments.
    """
    shipment_state, in_transit = (
        KeyedTable(spark, f"{target}/{name}", SHIPMENT_COLUMNS, ["order_id"])
        for name in ("shipments", "on_the_road")
    )
    counts = KeyedTable(
        spark, f"{target}/counts", {**COUNT_KEYS, "n": "bigint"}, [*COUNT_KEYS], 1
    )
    open_alerts = KeyedTable(
        spark, f"{target}/open_alerts", ALERT_COLUMNS, ["order_id"], 1
    )
    market = Marketplace.read(spark, source)
    clock = FeedClock(spark, target)
    zip_lookup = build_zip_lookup(market.geolocation)
    if not counts.is_started():
        null_sequence = {
            name: F.lit(None).cast(dtype)
            for name, dtype in CHANGE_SEQUENCE_COLUMNS.items()
        }
        shipment_state.replace(
            INITIAL_VERSION, shipments(market, zip_lookup).withColumns(null_sequence)
        )
        counts.replace(INITIAL_VERSION, transit_counts(shipment_state.read()))

    def apply_batch(updates: DataFrame, version: int) -> None:
        latest = materialize(
            shipment_state.improvements(version, updates, LATEST_CHANGE)
        )
        orders = latest.select(*ORDER_COLUMNS, *CHANGE_SEQUENCE_COLUMNS)
        shipment_state.apply(
            version,
            shipments(Marketplace.read(spark, source).narrowed_to(orders), zip_lookup),
        )
        changed = materialize(
            shipment_state.read(matching=broadcast_if_small(latest.select("order_id")))
        )
        retractions = transit_counts(latest.select("previous.*")).withColumn(
            "n", -F.col("n")
        )
        partial_counts = union_by_name(
            [counts.read(before=version), transit_counts(changed), retractions]
        )
        totals = partial_counts.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))
        counts.replace(version, totals.filter(F.col("n") > 0))
        clock.advance(updates, version)

        shipped = changed.filter(is_shipped())
        in_transit.apply(version, shipped.filter(F.isnull(ARRIVAL)), clearing=latest)
        baselines = broadcast_if_small(
            transit_norms.compute_monthly_baselines(counts.read())
        )
        open_alerts.replace(
            version, _build_alerts(in_transit.read(), baselines, clock, parent_weight)
        )
        if missing_count := transit_norms.filter_missing_baseline(
            shipped, baselines
        ).count():
            log.warning(
                "%d shipments have no earlier deliveries to be compared with",
                missing_count,
            )

    consume_updates(spark, source, target, apply_batch, pace)
    feed_shipments = shipment_state.read().filter(
        F.col("update_id").isNotNull() & is_shipped()
    )
    baselines = broadcast_if_small(
        transit_norms.compute_monthly_baselines(counts.read())
    )
    return _build_alerts(feed_shipments, baselines, clock, parent_weight)


def _build_alerts(
    shipped: DataFrame, baselines: DataFrame, clock: FeedClock, parent_weight: float
) -> DataFrame:
    end_time = clock.arrival_or_now()
    return (
        transit_norms.with_alert_time(
            transit_norms.with_baseline(shipped, baselines, parent_weight)
        )
        .withColumns(
            {
                "transit_days": days_between(CARRIER, end_time),
                "lead_days": days_between(
                    "flagged_at", transit_norms.slow_threshold_time()
                ),
                "is_open": F.isnull(ARRIVAL),
            }
        )
        .filter((F.col("flagged_at") <= end_time) & (F.col("lead_days") > 0))
        .select(*ALERT_COLUMNS)
    )
