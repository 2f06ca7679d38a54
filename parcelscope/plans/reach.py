"""Monthly HyperLogLog sketches of distinct buyers and sellers, mergeable over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.times import month_of
from parcelscope.operators.staging import materialize
from parcelscope.plans.dashboard import ALL_LABEL
from parcelscope.plans.fact import placed_orders, sold_items, join_items_to_orders
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.marketplace import Marketplace

SKETCH_KEYS = ["customer_state", "order_ym"]

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_PRECISION = 14


def monthly_sketches(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Build customer and seller sketches, with order counts, per customer state and month."""
    orders = materialize(
        placed_orders(market, period)
        .dropna(subset=["customer_state"])
        .withColumn("order_ym", month_of("order_purchase_timestamp"))
        .select(*SKETCH_KEYS, "order_id", "customer_unique_id")
    )
    customer_sketches = orders.groupBy(*SKETCH_KEYS).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customer_unique_id", SKETCH_PRECISION).alias("people_sketch"),
    )
    seller_sketches = (
        join_items_to_orders(sold_items(market), orders, market)
        .groupBy(*SKETCH_KEYS)
        .agg(F.hll_sketch_agg("seller_id", SKETCH_PRECISION).alias("seller_sketch"))
    )
    return customer_sketches.join(seller_sketches, SKETCH_KEYS, "left")


def estimate_counts(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge monthly sketches per group. Filter them first to count over a shorter period."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
        )

    return sketches.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        estimate_distinct("people_sketch").alias("people"),
        estimate_distinct("seller_sketch").alias("seller_cnt"),
    )


def estimate_state_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per state, by month and across all months."""
    exploded = sketches.withColumn(
        "order_ym", F.explode(F.array("order_ym", F.lit(ALL_LABEL)))
    )
    return estimate_counts(exploded, *SKETCH_KEYS)
