"""Data quality checks for the marts, and reconciliation against the delivery study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import any_null
from parcelscope.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum,
    rounded_percentage,
)
from parcelscope.operators.frames import create_literal_frame, merge_single_row_frames
from parcelscope.plans import items as study
from parcelscope.plans.fact import (
    active_sellers,
    item_value,
    placed_orders,
    sold_items,
    join_items_to_orders,
    with_order_flags,
)
from parcelscope.rules import DELIVERED, OBSERVATION_PERIOD, Period
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import APPROVAL, ARRIVAL, CARRIER, PURCHASE

EXAMPLE_ORDERS = 10
KEPT = "kept"

# Reasons for dropping an item from the delivery study, in priority order. `KEPT` is the default.
REASONS = (
    "no_order",
    "no_product",
    "no_category",
    "no_translation",
    "no_customer",
    "no_seller",
    "not_delivered",
    "outside_window",
    "missing_time",
    "reversed_time",
    KEPT,
)


def primary_key_check(fact: DataFrame, key: str = "order_id") -> DataFrame:
    """Return one row with the row count and distinct key count, which should be equal."""
    return fact.agg(
        F.count("*").alias("rows_cnt"), F.count_distinct(key).alias("pk_cnt")
    )


def multi_item_orders(items: DataFrame) -> DataFrame:
    """Return the id and item count of each order with more than one item row."""
    counts = items.groupBy("order_id").agg(F.count("order_id").alias("item_cnt"))
    return counts.filter(F.col("item_cnt") > 1)


def largest_orders(item_counts: DataFrame, limit: int = EXAMPLE_ORDERS) -> DataFrame:
    """Return the `multi_item_orders` rows that would fan out most in an unaggregated join."""
    return item_counts.orderBy(F.desc("item_cnt"), "order_id").limit(limit)


def check_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row counting orders of any date with no matching customer, expected to be 0."""
    unmatched = (
        orders.groupBy("customer_id")
        .count()
        .join(customers, "customer_id", "left_anti")
    )
    return unmatched.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_orders"))


def check_reconciliation(state_mart: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return one row comparing the sum of per-state customer counts with the distinct count.

    The sum is higher when customers have ordered to more than one state.
    """
    return merge_single_row_frames(
        state_mart.agg(F.sum("customer_cnt").alias("state_sum")),
        buyers.agg(F.count_distinct("customer_unique_id").alias("fact_cust")),
    )


def check_reconciliation_before_build(
    buyers: DataFrame, market: Marketplace
) -> DataFrame:
    """Compute the result of `check_reconciliation` without building the state mart.

    Sellers are only read if no buyer has a state, to distinguish a sum of 0 from an empty mart.
    """
    buyer_states = buyers.select("customer_unique_id", "customer_state").distinct()
    per_buyer = buyer_states.groupBy("customer_unique_id").agg(
        F.count("customer_state").alias("states")
    )
    state_count = F.when(
        F.col("customer_unique_id").isNotNull(), F.col("states")
    ).otherwise(0)
    state_sum, customer_count = per_buyer.agg(
        F.sum(F.when(F.col("states") > 0, state_count)), F.count("customer_unique_id")
    ).first()
    if (
        state_sum is None
        and not active_sellers(market).dropna(subset="seller_state").isEmpty()
    ):
        state_sum = 0
    metrics = {"state_sum": state_sum, "fact_cust": customer_count}
    return create_literal_frame(
        buyers.sparkSession, [metrics], "state_sum bigint, fact_cust bigint"
    )


def outlier_check(fact: DataFrame) -> DataFrame:
    """Return one row counting non-positive transit times and null purchase timestamps.

    A count is null when there are no values to check.
    """
    return fact.agg(
        F.sum((F.col("transit_day") <= 0).cast("int")).alias("bad_transit"),
        F.sum(F.col("order_purchase_ts").isNull().cast("int")).alias("null_ts"),
    )


def repeat_rate_check(buyers: DataFrame) -> DataFrame:
    """Return one row with the percentage of buyers who made more than one purchase."""
    rate = rounded_percentage(F.count_if(F.col("frequency") > 1), F.count("*"), 2)
    return buyers.agg(rate.alias("repeat_rate_pct"))


def items_with_drop_reason(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Label each item with the first `reason` the delivery study drops it, or 'kept'.

    Each rule is evaluated as soon as its columns are available, so later joins shuffle a single
    reason code instead of the status, timestamps and category names.
    """

    def with_match_flag(df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, F.lit(True))

    delivery_reason = _first_reason(
        not_delivered=~F.col("order_status").eqNullSafe(DELIVERED),
        outside_window=any_null(PURCHASE) | ~period.contains(PURCHASE),
        missing_time=any_null(APPROVAL, CARRIER, ARRIVAL),
        reversed_time=~study.has_ordered_milestones(),
    )
    orders = (
        market.orders.withColumn("delivery_fate", delivery_reason)
        .join(with_match_flag(market.customers, "has_customer"), "customer_id", "left")
        .withColumn(
            "order_fate",
            _first_reason("delivery_fate", no_customer=any_null("has_customer")),
        )
    )
    item_reason = _first_reason(
        no_product=any_null("has_product"),
        no_category=any_null("product_category_name"),
        no_translation=any_null(study.CATEGORY),
        no_seller=any_null("has_seller"),
    )
    # Join the smaller sellers table first: if Spark broadcasts it, `seller_id` is never shuffled.
    items = (
        market.items.withColumn("item_value", item_value())
        .join(with_match_flag(market.sellers, "has_seller"), "seller_id", "left")
        .join(with_match_flag(market.products, "has_product"), "product_id", "left")
        .join(market.translations, "product_category_name", "left")
        .withColumn("item_fate", item_reason)
    )
    reason_index = _first_reason(
        "item_fate", "order_fate", no_order=any_null("order_fate")
    )
    return join_items_to_orders(items, orders, market, "left").select(
        *study.ITEM_KEY,
        F.col("item_value").cast(MONEY_TOTAL_TYPE),
        F.lit(list(REASONS))[reason_index].alias("reason"),
    )


def _first_reason(*reason_cols: str, **rules: Column) -> Column:
    """Return the lowest `REASONS` index among `reason_cols` and the matching rules."""
    indices = [
        F.when(condition, REASONS.index(reason)) for reason, condition in rules.items()
    ]
    return F.least(*reason_cols, *indices, F.lit(REASONS.index(KEPT)))


def summarize_attrition(labeled_items: DataFrame) -> DataFrame:
    """Aggregate item count, order count and value per reason from `items_with_drop_reason`."""
    return labeled_items.groupBy("reason").agg(
        F.count("*").alias("item_cnt"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("item_value").alias("total_value"),
    )


def reconcile_fact_with_study(
    market: Marketplace, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Count fact table orders, delivery study orders and their mismatches per month.

    Both sets of definitions are applied to the same rows, so each source is read only once.
    """
    order_values = (
        sold_items(market)
        .join(market.products, "product_id", "left")
        .join(market.translations, "product_category_name", "left")
        .groupBy("order_id")
        .agg(
            F.sum(item_value()).alias("fact_value"),
            F.sum(F.when(F.col(study.CATEGORY).isNotNull(), item_value())).alias(
                "study_value"
            ),
        )
    )
    review_scores = market.reviews.groupBy("order_id").agg(
        F.max("review_score").alias("fact_score"),
        F.avg("review_score").alias("study_score"),
    )
    orders = (
        placed_orders(market, period)
        .join(order_values, "order_id", "left")
        .join(review_scores, "order_id", "left")
    )
    in_study = study.is_clean(period) & F.col("study_value").isNotNull()
    mismatches = {
        "late_differs": F.col("is_late") != study.late_flag(),
        "slow_differs": F.col("is_prolonged") != study.slow_flag(),
        "review_differs": F.col("fact_score") != F.col("study_score"),
        "value_differs": F.col("fact_value") != F.col("study_value"),
    }
    return (
        study.with_durations(with_order_flags(orders))
        .groupBy("order_ym")
        .agg(
            F.count("*").alias("fact_orders"),
            F.count_if(in_study).alias("study_orders"),
            *[
                F.count_if(in_study & differs).alias(name)
                for name, differs in mismatches.items()
            ],
        )
    )
