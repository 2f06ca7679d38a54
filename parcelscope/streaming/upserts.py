"""Upsert the order change feed into the orders table and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.keys import profile_key
from parcelscope.operators.staging import materialize
from parcelscope.plans.fact import FACT_COLUMNS, fact_order
from parcelscope.plans.geography import build_zip_lookup
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import ORDER_COLUMNS, TEXT, to_ddl
from parcelscope.streaming.feed import (
    AVAILABLE_NOW,
    CHANGE_SEQUENCE_COLUMNS,
    INITIAL_VERSION,
    LATEST_CHANGE,
    TriggerConfig,
    consume_updates,
)

# Each updated order retains its original row, so that a later correction that reverts to it
# is classified as unchanged.
HISTORY_COLUMNS = {
    **CHANGE_SEQUENCE_COLUMNS,
    "original": f"struct<{to_ddl(ORDER_COLUMNS)}>",
}


def upsert_orders(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Load the initial orders snapshot, then upsert the latest change per order from the feed."""
    columns = {**ORDER_COLUMNS, **HISTORY_COLUMNS, "outcome": TEXT}
    orders = KeyedTable(spark, f"{target}/orders", columns, ["order_id"])
    if not orders.is_started():
        null_history = {
            name: F.lit(None).cast(dtype) for name, dtype in HISTORY_COLUMNS.items()
        }
        initial_orders = Marketplace.read(spark, source).orders.withColumns(
            null_history
        )
        orders.replace(
            INITIAL_VERSION, initial_orders.withColumn("outcome", F.lit("unchanged"))
        )

    def apply_batch(updates: DataFrame, version: int) -> None:
        orders.apply(
            version, _with_outcome(orders.improvements(version, updates, LATEST_CHANGE))
        )

    consume_updates(spark, source, target, apply_batch, pace)
    return orders.read().select(*ORDER_COLUMNS, "update_id", "outcome")


def _with_outcome(changes: DataFrame) -> DataFrame:
    previous = F.col("previous")
    is_first_change = previous.isNotNull() & previous["update_id"].isNull()
    previous_order = F.struct(*[previous[name].alias(name) for name in ORDER_COLUMNS])
    original = F.when(is_first_change, previous_order).otherwise(previous["original"])
    outcome = (
        F.when(original.isNull(), "inserted")
        .when(original == F.struct(*ORDER_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return changes.withColumns({"original": original, "outcome": outcome})


def refresh_fact(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = OBSERVATION_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Build the fact table once, then recompute only the orders changed by the feed.

    An order is deleted if a correction moves it out of `period` or leaves no matching customer.
    """
    market = Marketplace.read(spark, source)
    zip_lookup = build_zip_lookup(market.geolocation)
    fact = KeyedTable(spark, f"{target}/fact_order", FACT_COLUMNS, ["order_id"])
    applied_columns = {"order_id": TEXT, **CHANGE_SEQUENCE_COLUMNS}
    applied_changes = KeyedTable(
        spark, f"{target}/applied_changes", applied_columns, ["order_id"]
    )
    if not fact.is_started():
        fact.replace(
            INITIAL_VERSION,
            _validate_unique_orders(fact_order(market, period, zip_lookup)),
        )

    def apply_batch(updates: DataFrame, version: int) -> None:
        latest = materialize(
            applied_changes.improvements(version, updates, LATEST_CHANGE)
        )
        batch_market = Marketplace.read(spark, source).narrowed_to(
            latest.select(*ORDER_COLUMNS)
        )
        fact.apply(
            version,
            _validate_unique_orders(fact_order(batch_market, period, zip_lookup)),
            clearing=latest,
        )
        applied_changes.apply(version, latest)

    consume_updates(spark, source, target, apply_batch, pace)
    return fact.read()


def _validate_unique_orders(df: DataFrame) -> DataFrame:
    """Materialize `df` and raise on duplicate order IDs, so stored rows need no revalidation."""
    df = materialize(df)
    if duplicate_count := profile_key(df, ["order_id"]).first().repeated_keys:
        raise ValueError(
            f"{duplicate_count} orders would have several rows in the fact"
        )
    return df
