"""Operational reports for the logistics and marketing teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import money_sum
from parcelscope.functions.times import (
    calendar_days_between,
    days_between,
    epoch_seconds,
    mean_days,
)
from parcelscope.operators.distribution import Distribution
from parcelscope.operators.staging import broadcast_if_small, materialize
from parcelscope.plans.fact import promised_days
from parcelscope.plans.items import CATEGORY, DURATIONS, late_flag
from parcelscope.plans.rfm import CUSTOMER_KEY
from parcelscope.rules import DELIVERED, MID_BAND_KM, SLOW_DAYS, distance_tier
from parcelscope.sources.schemas import ARRIVAL, CARRIER, PURCHASE

ROUTE_KEYS = ["seller_state", "customer_state"]

# A delivery of at most this many days can be advertised as fast.
FAST_DAYS = 10

# Minimum percentage of a route's orders that must have arrived within the suggested estimate.
ESTIMATE_COVERAGE_PCT = 90


def filter_long_estimates(orders: DataFrame, days: int = SLOW_DAYS) -> DataFrame:
    """Add `promised_days` and keep the orders whose delivery estimate exceeds `days`."""
    return orders.withColumn("promised_days", promised_days()).filter(
        F.col("promised_days") > days
    )


def high_risk_orders(
    orders: DataFrame, customers: DataFrame, days: int = SLOW_DAYS
) -> DataFrame:
    """Return orders with a long delivery estimate and the customer to notify, if known."""
    return (
        filter_long_estimates(orders, days)
        .join(customers, "customer_id", "left")
        .select("order_id", "customer_unique_id", "customer_state", "promised_days")
    )


def category_summary(items: DataFrame) -> DataFrame:
    """Aggregate order count, item count and total value per English category name."""
    return items.groupBy(F.col(CATEGORY).alias("category")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("item_cnt"),
        money_sum("item_value").alias("total_value"),
    )


def _aggregate_per_order(clean_items: DataFrame, *keys: str) -> DataFrame:
    """Roll items up to one row per order and `keys`, with an item count and order measures."""
    measures = [
        F.max(name).alias(name) for name in (*DURATIONS, "review_score", "is_slow")
    ]
    return clean_items.groupBy("order_id", *keys).agg(
        F.count("*").alias("item_cnt"), *measures
    )


def fast_delivery_segments(
    clean_items: DataFrame, fast_days: float = FAST_DAYS
) -> DataFrame:
    """Rank categories within each customer state by mean delivery time, fastest first."""
    orders = _aggregate_per_order(
        clean_items.dropna(subset=["customer_state"]), "customer_state", CATEGORY
    )
    segments = orders.groupBy("customer_state", F.col(CATEGORY).alias("category")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("deliver") <= fast_days).alias("fast_orders"),
        mean_days("deliver").alias("avg_deliver"),
        F.avg("review_score").alias("avg_review"),
    )
    rank_window = Window.partitionBy("customer_state").orderBy(
        "avg_deliver", "category"
    )
    return segments.withColumn("speed_rank", F.row_number().over(rank_window))


def seller_delay_scorecard(clean_items: DataFrame) -> DataFrame:
    """Summarize preprocessing and transit times, slow and late orders, and reviews per seller."""
    sales = materialize(
        _aggregate_per_order(clean_items, "seller_id").drop("order_id", "deliver")
    )
    medians = Distribution(sales, "transit", ["seller_id"]).quantiles(
        {"median_transit": 0.5}
    )
    seller_stats = sales.groupBy("seller_id").agg(
        F.sum("item_cnt").alias("item_cnt"),
        F.count("*").alias("orders"),
        F.sum("is_slow").alias("slow_orders"),
        F.sum(late_flag()).alias("late_orders"),
        mean_days("preprocessing").alias("avg_preprocessing"),
        mean_days("transit").alias("avg_transit"),
        F.avg("review_score").alias("avg_review"),
    )
    scorecard = seller_stats.join(medians, "seller_id")
    return scorecard.select(*seller_stats.columns[:-1], "median_transit", "avg_review")


def mid_distance_exceptions(geocoded_items: DataFrame) -> DataFrame:
    """Compare each slow mid-distance order with the mean transit time of the distance band.

    Items that are not slow are only needed for the band mean, so a single aggregation groups the
    slow orders and collapses all other items into one row with a null order id.
    """
    is_slow = F.col("is_slow") == 1
    keys = [
        F.when(is_slow, F.col(name)).alias(name)
        for name in ("order_id", "customer_state", "seller_id")
    ]
    shipments = materialize(
        geocoded_items.filter(F.col("distance_km").between(*MID_BAND_KM))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("item_cnt"),
            F.max("distance_km").alias("distance_km"),
            mean_days("transit").alias("transit"),
        )
    )
    band_mean = shipments.agg(
        F.sum(F.col("transit") * F.col("item_cnt")) / F.sum("item_cnt")
    ).first()[0]
    return (
        shipments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "customer_state")
        .agg(
            F.sum("item_cnt").alias("item_cnt"),
            F.count("*").alias("seller_cnt"),
            F.max("distance_km").alias("distance_km"),
            F.max("transit").alias("transit"),
        )
        .withColumn("band_transit", F.lit(band_mean).cast("double"))
        .withColumn("ratio", F.try_divide("transit", "band_transit"))
    )


def route_delivery_estimates(
    outcomes: DataFrame, coverage_pct: int = ESTIMATE_COVERAGE_PCT
) -> DataFrame:
    """Compute mean promised days and a suggested estimate per route from `fact.order_outcomes`.

    Orders are pre-aggregated by route and delivery days, so the cumulative sum used for the exact
    percentile processes one row per day regardless of the route's order volume.
    """
    is_completed = (F.col("order_status") == DELIVERED) & (
        F.col(CARRIER) < F.col(ARRIVAL)
    )
    counts_by_days = (
        outcomes.filter(is_completed)
        .dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS, calendar_days_between(PURCHASE, ARRIVAL).alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("is_late").alias("late_orders"),
            F.sum(promised_days()).alias("promised"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEYS)
    cumulative_orders = F.sum("orders").over(route_window.orderBy("days"))
    meets_coverage = (
        cumulative_orders * 100 >= F.sum("orders").over(route_window) * coverage_pct
    )
    return (
        counts_by_days.withColumn("covers", meets_coverage)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("late_orders").alias("late_orders"),
            (F.sum("promised") / F.sum("orders")).alias("avg_promised_days"),
            F.min(F.when(F.col("covers"), F.col("days"))).alias("suggested_days"),
        )
    )


def action_audiences(
    outcomes: DataFrame, estimates: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Build one row per customer and recommended action from `fact.geocoded_order_outcomes`.

    Nearby buyers are targeted for fast delivery advertising, and slow mid-distance orders are
    flagged for investigation. Buyers with a long distance or delivery estimate should be told what
    to expect. `estimates` holds the route delivery estimates, and `buyers` is the buyer mart.
    """
    tier = distance_tier("distance_km")
    is_slow = days_between(PURCHASE, ARRIVAL) >= SLOW_DAYS
    actions = F.array(
        F.when(tier == "near", "fast_delivery"),
        F.when((tier == "mid") & is_slow, "investigate"),
        F.when((tier == "long") | (promised_days() > SLOW_DAYS), "manage_expectations"),
    )
    latest_order = F.min(F.struct(-epoch_seconds(PURCHASE), "order_id", *ROUTE_KEYS))
    audiences = (
        outcomes.withColumn("action", F.explode(F.array_compact(actions)))
        .groupBy(CUSTOMER_KEY, "action")
        .agg(
            F.count("*").alias("orders"),
            money_sum("order_value").alias("total_value"),
            F.min("review_score").alias("worst_review"),
            latest_order["order_id"].alias("last_order_id"),
            *[latest_order[name].alias(name) for name in ROUTE_KEYS],
        )
    )
    score_cols = ["r_score", "f_score", "m_score"]
    suggestions = broadcast_if_small(estimates.select(*ROUTE_KEYS, "suggested_days"))
    return (
        audiences.join(suggestions, ROUTE_KEYS, "left")
        .join(buyers.select(CUSTOMER_KEY, *score_cols), CUSTOMER_KEY, "left")
        .select(*audiences.drop("seller_state").columns, "suggested_days", *score_cols)
    )
