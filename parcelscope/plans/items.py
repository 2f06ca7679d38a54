"""Delivery study tables: denormalized items, their clean subset, and order-level aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.bins import bin_by_edges
from parcelscope.functions.columns import flag
from parcelscope.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from parcelscope.functions.times import days_between
from parcelscope.plans.fact import item_value, join_items_to_orders
from parcelscope.plans.geography import with_distance, build_zip_lookup
from parcelscope.rules import (
    DELIVERED,
    DELIVERY_BIN_EDGES,
    OBSERVATION_PERIOD,
    SLOW_DAYS,
    Period,
)
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import (
    APPROVAL,
    ARRIVAL,
    CARRIER,
    ESTIMATE,
    ORDER_COLUMNS,
    PURCHASE,
)

CATEGORY = "product_category_name_english"
CATEGORY_NAMES = ("product_category_name", CATEGORY)
ITEM_KEY = ("order_id", "order_item_id")

# Start and end timestamp columns for each study duration, measured in fractional days.
DURATIONS = {
    "delay": (ESTIMATE, ARRIVAL),
    "deliver": (PURCHASE, ARRIVAL),
    "transit": (CARRIER, ARRIVAL),
    "preprocessing": (APPROVAL, CARRIER),
}

# Cohorts overlap: every clean item is in "all", and slow items are also in "slow".
COHORTS = ("all", "slow")

ITEM_WIDE_COLUMNS = (
    *ORDER_COLUMNS,
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "product_category_name",
    CATEGORY,
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "review_score",
    *DURATIONS,
    "item_value",
)

CLEAN_ITEM_COLUMNS = (
    *ITEM_KEY,
    "seller_id",
    "customer_unique_id",
    "customer_state",
    "seller_state",
    CATEGORY,
    "review_score",
    *DURATIONS,
    "item_value",
    "is_slow",
)

ORDER_WIDE_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_item_id",
    "seller_id",
    "main_category",
    "order_value",
    "review_score",
    *DURATIONS,
    "is_late",
    "deliver_bin",
)


def mean_review_per_order(reviews: DataFrame) -> DataFrame:
    """Return the mean review score for each reviewed order."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def with_durations(orders: DataFrame) -> DataFrame:
    """Add the four study durations without rounding, preserving negative values."""
    return orders.withColumns(
        {name: days_between(*bounds) for name, bounds in DURATIONS.items()}
    )


def has_ordered_milestones() -> Column:
    """Check whether approval, carrier handover and arrival timestamps are non-null and in order."""
    return (F.col(APPROVAL) <= F.col(CARRIER)) & (F.col(CARRIER) <= F.col(ARRIVAL))


def is_clean(period: Period) -> Column:
    """Check whether an order is delivered, was purchased in `period` and has ordered milestones."""
    is_delivered = F.col("order_status") == DELIVERED
    return is_delivered & period.contains(PURCHASE) & has_ordered_milestones()


def slow_flag(slow_days: float = SLOW_DAYS) -> Column:
    """Flag orders that took at least `slow_days` from purchase to arrival."""
    return flag(F.col("deliver") >= slow_days)


def late_flag() -> Column:
    """Flag orders that arrived after the estimated delivery timestamp, even on the same day."""
    return flag(F.col("delay") > 0)


def clean_delivered(df: DataFrame, period: Period = OBSERVATION_PERIOD) -> DataFrame:
    """Filter to item or order rows that satisfy `is_clean`, and add `is_slow`."""
    return df.filter(is_clean(period)).withColumn("is_slow", slow_flag())


def _join_category_and_seller(items: DataFrame, market: Marketplace) -> DataFrame:
    """Join items to their English category and seller, dropping items that lack either.

    Each source table is joined directly, so Spark has size statistics and can broadcast it if it
    is small. Joining products to translations first would leave no usable size estimate.
    """
    return (
        items.join(market.products, "product_id")
        .join(market.translations, "product_category_name")
        .join(market.sellers, "seller_id")
    )


def _orders_with_review_and_customer(market: Marketplace) -> DataFrame:
    """Join orders to their customer and mean review score ahead of the item join.

    Reviews are joined at order grain, before the fan-out to items. They are joined last, so the
    result is already partitioned by `order_id` for the item join.
    """
    orders = market.orders.join(market.customers, "customer_id")
    return orders.join(mean_review_per_order(market.reviews), "order_id", "left")


def _as_item_wide(joined: DataFrame) -> DataFrame:
    with_value = joined.withColumn("item_value", item_value().cast(MONEY_TOTAL_TYPE))
    return with_durations(with_value).select(*ITEM_WIDE_COLUMNS)


def item_wide(market: Marketplace) -> DataFrame:
    """Return one row per item with a matching order, customer, seller and translated category.

    Categories are dictionary-encoded for the shuffle, and both names are decoded after the last
    join. The category dictionary is sent to every task; its size is independent of sales volume.
    """
    category_names = F.struct(*CATEGORY_NAMES)
    categories = market.translations.agg(
        F.sort_array(F.collect_set(category_names))
    ).scalar()
    encoded = market.translations.withColumn(
        "category_no", F.array_position(categories, category_names)
    )
    items = _join_category_and_seller(
        market.items, market.replacing(category_translation=encoded)
    )
    joined = join_items_to_orders(
        items.drop(*CATEGORY_NAMES), _orders_with_review_and_customer(market), market
    )
    category = F.element_at(categories, F.col("category_no").cast("int"))
    return _as_item_wide(
        joined.withColumns({name: category[name] for name in CATEGORY_NAMES})
    )


def orders_with_item_count(market: Marketplace) -> DataFrame:
    """Return the order columns of `item_wide` at order grain, with the item count as `item_cnt`."""
    items = _join_category_and_seller(market.items, market)
    counts = items.groupBy("order_id").agg(F.count("*").alias("item_cnt"))
    return with_durations(
        _orders_with_review_and_customer(market).join(counts, "order_id")
    )


def clean_items(market: Marketplace, period: Period = OBSERVATION_PERIOD) -> DataFrame:
    """Return the `item_wide` rows that satisfy `is_clean`."""
    return clean_delivered(item_wide(market), period)


def slow_items(market: Marketplace, period: Period = OBSERVATION_PERIOD) -> DataFrame:
    """Return the `clean_items` rows flagged as slow.

    Few orders are slow, so joining orders first reduces the input to the remaining joins.
    """
    items = join_items_to_orders(
        market.items, _orders_with_review_and_customer(market), market
    )
    wide_items = _as_item_wide(_join_category_and_seller(items, market))
    return clean_delivered(wide_items, period).filter(F.col("is_slow") == 1)


def located_items(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Return `clean_items` with seller and customer coordinates and the distance between them."""
    return with_distance(
        clean_items(market, period), build_zip_lookup(market.geolocation)
    )


def geocoded_slow_items(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Return the `located_items` rows flagged as slow."""
    return with_distance(
        slow_items(market, period), build_zip_lookup(market.geolocation)
    )


def explode_cohorts(items: DataFrame) -> DataFrame:
    """Emit one row per item and `cohort` it belongs to, so both cohorts aggregate in one pass."""
    cohorts = F.when(F.col("is_slow") == 1, F.lit(list(COHORTS))).otherwise(
        F.lit([COHORTS[0]])
    )
    return items.withColumn("cohort", F.explode(cohorts))


def clean_orders(market: Marketplace, period: Period = OBSERVATION_PERIOD) -> DataFrame:
    """Return the orders in `order_wide` without the item columns, which saves a shuffle."""
    order_ids = (
        _join_category_and_seller(market.items, market).select("order_id").distinct()
    )
    return _study_orders(market, period, order_ids)


def order_wide(market: Marketplace, period: Period = OBSERVATION_PERIOD) -> DataFrame:
    """Summarize each order with clean items: first item, main category, value, lateness and bin."""
    item_rollup = _aggregate_order_items(
        _join_category_and_seller(market.items, market), ["order_id"]
    )
    return _study_orders(market, period, item_rollup).select(*ORDER_WIDE_COLUMNS)


def aggregate_to_orders(items: DataFrame) -> DataFrame:
    """Build `order_wide` from a stored table of clean items."""
    order_columns = [
        "order_id",
        "customer_unique_id",
        "customer_state",
        "review_score",
        *DURATIONS,
    ]
    return _with_late_flag_and_bin(_aggregate_order_items(items, order_columns)).select(
        *ORDER_WIDE_COLUMNS
    )


def _aggregate_order_items(items: DataFrame, order_columns: list[str]) -> DataFrame:
    """Compute each order's first item, total value and top category by item count, then value."""
    by_category = items.groupBy(*order_columns, CATEGORY).agg(
        F.count("*").alias("items"),
        F.sum(item_value()).alias("value"),
        F.min(F.struct("order_item_id", "seller_id")).alias("first_item"),
    )
    category_sort_key = F.struct(-F.col("items"), -F.col("value"), CATEGORY)
    by_order = by_category.groupBy(*order_columns).agg(
        F.min("first_item").alias("first_item"),
        F.min_by(CATEGORY, category_sort_key).alias("main_category"),
        money_sum("value").alias("order_value"),
    )
    return by_order.select(
        *order_columns, "first_item.*", "main_category", "order_value"
    )


def _study_orders(
    market: Marketplace, period: Period, item_rollup: DataFrame
) -> DataFrame:
    orders = (
        market.orders.join(market.customers, "customer_id")
        .join(item_rollup, "order_id")
        .join(mean_review_per_order(market.reviews), "order_id", "left")
    )
    return _with_late_flag_and_bin(clean_delivered(with_durations(orders), period))


def _with_late_flag_and_bin(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "is_late": late_flag(),
            "deliver_bin": bin_by_edges("deliver", DELIVERY_BIN_EDGES),
        }
    )
