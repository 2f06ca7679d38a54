"""Monthly and review score marts, maintained incrementally from running totals.

Orders, items and reviews are all read as streams, since they can arrive in any order. Each order's
contribution to the totals is stored, and is replaced whenever a new row for that order arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators.frames import union_by_name
from parcelscope.operators.staging import materialize
from parcelscope.plans import marts
from parcelscope.plans.fact import FACT_COLUMNS, order_outcomes
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.marketplace import Marketplace
from parcelscope.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_feed,
)

FEEDS = ("market_orders", "order_items", "order_reviews")

# Columns used to compute an order's contribution to the totals.
ORDER_MEASURES = (
    "review_score",
    "is_canceled",
    "order_value",
    "transit_day",
    "delivery_days",
)


class IncrementalMart:
    """A persisted mart with one row per `key`, derived from running totals by `finalize`."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        key: str,
        finalize: Callable[[DataFrame], DataFrame],
    ) -> None:
        def make_order_table(name: str, *columns: str) -> KeyedTable:
            schema = {column: FACT_COLUMNS[column] for column in ("order_id", *columns)}
            return KeyedTable(spark, f"{target}/{name}", schema, ["order_id"])

        self._spark = spark
        self._target = target
        self._key = key
        self._finish = finalize
        self._counted = make_order_table("counted_orders", key, *ORDER_MEASURES)
        self._unmatched = make_order_table("unmatched_orders")
        total_columns = {key: FACT_COLUMNS[key], **marts.TOTAL_COLUMNS}
        self._totals = KeyedTable(
            spark, f"{target}/totals", total_columns, [key], buckets=1
        )
        mart_columns = dict(finalize(self._totals.read()).dtypes)
        self._mart = KeyedTable(spark, f"{target}/mart", mart_columns, [key], buckets=1)

    def follow(self, source: str, period: Period, pace: TriggerConfig) -> DataFrame:
        """Consume the feeds in the `source` directory and return the updated mart."""

        def apply_batch(changed_ids: DataFrame, version: int) -> None:
            self._recount(
                changed_ids, version, Marketplace.read(self._spark, source), period
            )

        feeds = (
            read_feed(TableFolder(self._spark, source), name, pace) for name in FEEDS
        )
        consume_stream(
            union_by_name(feed.select("order_id") for feed in feeds),
            self._target,
            apply_batch,
            pace,
        )
        return self._mart.read()

    def _recount(
        self, changed_ids: DataFrame, version: int, market: Marketplace, period: Period
    ) -> None:
        # IDs whose order or customer record has not arrived yet are retried in every batch.
        order_ids = materialize(
            union_by_name(
                [changed_ids, self._unmatched.read(before=version)]
            ).distinct()
        )
        market = market.covering(order_ids)
        matched_orders = market.orders.join(
            market.customers, "customer_id", "left_semi"
        )
        self._unmatched.replace(
            version, order_ids.join(matched_orders, "order_id", "left_anti")
        )
        self._counted.apply(version, order_outcomes(market, period), clearing=order_ids)

        # Read both sides from the stored table so they stay consistent even if the sources grow.
        additions, retractions = (
            marts.order_contributions(self._counted.read(before, order_ids), self._key)
            for before in (None, version)
        )
        partial_totals = union_by_name(
            [
                self._totals.read(before=version),
                additions,
                marts.negate_totals(retractions),
            ]
        )
        self._totals.replace(
            version, partial_totals.groupBy(self._key).agg(*marts.sum_totals())
        )
        self._mart.replace(version, self._finish(self._totals.read()))


def maintain_monthly_mart(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = OBSERVATION_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate orders by purchase month, including late-arriving orders, items and reviews."""
    return IncrementalMart(spark, target, "order_ym", marts.monthly_mart).follow(
        source, period, pace
    )


def maintain_review_score_mart(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = OBSERVATION_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate orders by highest review score, reassigning them when a higher score arrives."""
    mart = IncrementalMart(spark, target, "review_score", marts.review_score_mart)
    return mart.follow(source, period, pace)
