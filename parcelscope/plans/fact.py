"""Order fact table: one row per order with stage durations, flags, value, distance and score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import flag
from parcelscope.functions.geo import great_circle_km
from parcelscope.functions.numbers import money_sum
from parcelscope.functions.times import (
    calendar_days_between,
    days_between,
    month_of,
    rounded_days_between,
    whole_hours_between,
)
from parcelscope.operators.salting import salted_join
from parcelscope.plans.geography import (
    CUSTOMER_POINT,
    SELLER_POINT,
    with_distance,
    with_zip_point,
    build_zip_lookup,
)
from parcelscope.rules import CANCELED, OBSERVATION_PERIOD, SLOW_DAYS, Period
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import APPROVAL, ARRIVAL, CARRIER, ESTIMATE, PURCHASE

FACT_COLUMNS = {
    "order_id": "string",
    "customer_unique_id": "string",
    "customer_state": "string",
    "seller_state": "string",
    "order_status": "string",
    "order_purchase_ts": "timestamp_ntz",
    "order_ym": "string",
    "is_canceled": "int",
    "approving_time_h": "bigint",
    "preprocessing_day": "double",
    "transit_day": "double",
    "delivery_days": "double",
    "estimate_diff": "int",
    "is_late": "int",
    "is_prolonged": "int",
    "order_value": "decimal(22,2)",
    "distance_km": "double",
    "review_score": "int",
}


def item_value() -> Column:
    """Return the item price plus freight."""
    return F.col("price") + F.col("freight_value")


def promised_days() -> Column:
    """Return the calendar days from purchase to the estimated delivery date."""
    return calendar_days_between(PURCHASE, ESTIMATE)


def orders_in_period(
    orders: DataFrame, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Filter to orders purchased within `period`."""
    return orders.filter(period.contains(PURCHASE))


def with_stage_durations(orders: DataFrame) -> DataFrame:
    """Add approval, preprocessing, transit and delivery durations, preserving negative values."""
    return orders.withColumns(
        {
            "approving_time_h": whole_hours_between(PURCHASE, APPROVAL),
            "preprocessing_day": rounded_days_between(APPROVAL, CARRIER),
            "transit_day": rounded_days_between(CARRIER, ARRIVAL),
            "delivery_days": rounded_days_between(APPROVAL, ARRIVAL),
        }
    )


def with_order_flags(orders: DataFrame, prolonged_days: float = SLOW_DAYS) -> DataFrame:
    """Add the purchase month, days past the estimated delivery date, and non-null status flags."""
    days_past_estimate = calendar_days_between(ESTIMATE, ARRIVAL)
    return orders.withColumns(
        {
            "order_ym": month_of(PURCHASE),
            "is_canceled": flag(F.col("order_status") == CANCELED),
            "estimate_diff": days_past_estimate,
            "is_late": flag(days_past_estimate > 0),
            "is_prolonged": flag(days_between(APPROVAL, ARRIVAL) >= prolonged_days),
        }
    )


def placed_orders(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Return the orders covered by the fact table, joined to their customers."""
    return orders_in_period(market.orders, period).join(market.customers, "customer_id")


def sold_items(market: Marketplace) -> DataFrame:
    """Join items to sellers, dropping items with no matching seller."""
    return market.items.join(market.sellers, "seller_id")


def join_items_to_orders(
    items: DataFrame, orders: DataFrame, market: Marketplace, how: str = "inner"
) -> DataFrame:
    """Join items to orders, salting the join key to mitigate skew from very large orders."""
    return salted_join(items, orders, market.items, "order_id", "order_item_id", how)


def active_customers(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Return the customers in the fact table, with their order count as `orders`."""
    orders = orders_in_period(market.orders, period)
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return market.customers.join(counts, "customer_id")


def active_sellers(market: Marketplace) -> DataFrame:
    """Return the sellers that appear in `order_items_geo`."""
    seller_ids = _with_destination(market.items, market).select("seller_id").distinct()
    return market.sellers.join(seller_ids, "seller_id")


def _with_destination(items: DataFrame, market: Marketplace) -> DataFrame:
    return join_items_to_orders(
        items, market.orders.join(market.customers, "customer_id"), market
    )


def order_items_geo(market: Marketplace, zip_lookup: DataFrame) -> DataFrame:
    """Return items of any date that match a seller, order and customer, with their distance."""
    return with_distance(
        _with_destination(sold_items(market), market), zip_lookup
    ).select(
        "order_id",
        "order_item_id",
        "seller_id",
        "seller_state",
        "price",
        "freight_value",
        "distance_km",
    )


def max_review_per_order(reviews: DataFrame) -> DataFrame:
    """Return the maximum review score for each reviewed order."""
    return reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def order_item_rollup(items_geo: DataFrame) -> DataFrame:
    """Compute each order's value, maximum distance and highest-priced item's seller state."""
    max_distance = F.max("distance_km").alias("distance_km")
    return items_geo.groupBy("order_id").agg(*_value_and_origin(), max_distance)


def with_shipment(
    orders: DataFrame, market: Marketplace, zip_lookup: DataFrame
) -> DataFrame:
    """Add the `order_item_rollup` columns to orders already joined to their customers.

    Using `order_items_geo` would join orders and customers a second time. Instead, items are
    pre-aggregated to one row per order, collecting their distinct origin coordinates. That set
    holds at most one entry per zip prefix, regardless of the order's item count.
    """
    origins = F.collect_set(F.struct(*SELLER_POINT)).alias("origins")
    items = with_zip_point(sold_items(market), zip_lookup, "seller")
    item_rollup = items.groupBy("order_id").agg(*_value_and_origin(), origins)
    distances = F.transform(
        "origins",
        lambda origin: great_circle_km(
            *[origin[axis] for axis in SELLER_POINT], *CUSTOMER_POINT
        ),
    )
    return (
        with_zip_point(orders, zip_lookup, "customer")
        .join(item_rollup, "order_id", "left")
        .withColumn("distance_km", F.array_max(distances))
        .drop("origins", *CUSTOMER_POINT)
    )


def shipments(market: Marketplace, zip_lookup: DataFrame) -> DataFrame:
    """Return orders of any date with their route and distance, where available."""
    return with_shipment(
        market.orders.join(market.customers, "customer_id", "left"), market, zip_lookup
    )


def is_shipped() -> Column:
    """Check whether an order was handed to the carrier and not canceled. It may have arrived."""
    return F.col(CARRIER).isNotNull() & (F.col("order_status") != CANCELED)


def fact_order(
    market: Marketplace,
    period: Period = OBSERVATION_PERIOD,
    zip_lookup: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from sources. Pass `zip_lookup` to reuse a `build_zip_lookup` result."""
    zip_lookup = (
        build_zip_lookup(market.geolocation) if zip_lookup is None else zip_lookup
    )
    return geocoded_order_outcomes(market, period, zip_lookup).select(*FACT_COLUMNS)


def geocoded_order_outcomes(
    market: Marketplace, period: Period, zip_lookup: DataFrame
) -> DataFrame:
    """Return the fact rows with the source order and customer columns."""
    return _with_outcome(
        with_shipment(placed_orders(market, period), market, zip_lookup), market
    )


def build_fact_from_staging(
    market: Marketplace, items_geo: DataFrame, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Build the fact table from a stored `order_items_geo` table."""
    orders = placed_orders(market, period).join(
        order_item_rollup(items_geo), "order_id", "left"
    )
    return _with_outcome(orders, market).select(*FACT_COLUMNS)


def order_outcomes(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Return the fact rows with the source order and customer columns, without `distance_km`.

    Items and reviews are aggregated to one row per order before joining, which also lets Spark
    eliminate those joins when an analysis uses none of their columns.
    """
    item_rollup = sold_items(market).groupBy("order_id").agg(*_value_and_origin())
    return _with_outcome(
        placed_orders(market, period).join(item_rollup, "order_id", "left"), market
    )


def _with_outcome(orders: DataFrame, market: Marketplace) -> DataFrame:
    with_reviews = orders.join(max_review_per_order(market.reviews), "order_id", "left")
    with_flags = with_order_flags(with_stage_durations(with_reviews))
    return with_flags.withColumn("order_purchase_ts", F.col(PURCHASE))


def _value_and_origin() -> tuple[Column, Column]:
    """Return aggregates for order value and origin state. The origin ignores null seller states."""
    price_desc_key = F.struct(F.col("price").isNull(), -F.col("price"), "order_item_id")
    origin_sort_key = F.when(F.col("seller_state").isNotNull(), price_desc_key)
    return (
        money_sum(item_value()).alias("order_value"),
        F.min_by("seller_state", origin_sort_key).alias("seller_state"),
    )
