"""The review score, monthly, state and seller marts.

The first two are derived from additive totals, so the batch build and the incremental streaming
updates share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import flag
from parcelscope.functions.numbers import (
    MONEY_TOTAL_TYPE,
    rounded_percentage,
    rounded_ratio,
)
from parcelscope.functions.times import TICKS_PER_DAY

TOTAL_COLUMNS = {
    "orders": "bigint",
    "valued_orders": "bigint",
    "value_sum": MONEY_TOTAL_TYPE,
    "canceled_orders": "bigint",
    "valued_canceled_orders": "bigint",
    "canceled_value_sum": MONEY_TOTAL_TYPE,
    "scored_orders": "bigint",
    "score_sum": "bigint",
    "timed_orders": "bigint",
    "delivery_ticks": "bigint",
}


def has_valid_timing() -> Column:
    """Return the filter for delivery averages: not canceled, with a positive transit time."""
    return (F.col("is_canceled") == 0) & (F.col("transit_day") > 0)


def order_contributions(fact: DataFrame, *keys: str) -> DataFrame:
    """Return each order's contribution to the additive totals of its group."""
    is_canceled = F.col("is_canceled") == 1
    value = F.col("order_value")
    canceled_value = F.when(is_canceled, value)
    score = F.when(~is_canceled, F.col("review_score"))
    ticks = F.when(has_valid_timing(), F.rint(F.col("delivery_days") * TICKS_PER_DAY))
    return fact.select(
        *keys,
        F.lit(1).alias("orders"),
        flag(value.isNotNull()).alias("valued_orders"),
        value.alias("value_sum"),
        flag(is_canceled).alias("canceled_orders"),
        flag(canceled_value.isNotNull()).alias("valued_canceled_orders"),
        canceled_value.alias("canceled_value_sum"),
        flag(score.isNotNull()).alias("scored_orders"),
        score.alias("score_sum"),
        flag(ticks.isNotNull()).alias("timed_orders"),
        ticks.cast("bigint").alias("delivery_ticks"),
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate contributions or totals so that adding them retracts their orders."""
    return totals.withColumns({name: -F.col(name) for name in TOTAL_COLUMNS})


def sum_totals() -> list[Column]:
    """Return the aggregate expressions that sum contributions or totals."""
    return [
        F.sum(name).cast(dtype).alias(name) for name, dtype in TOTAL_COLUMNS.items()
    ]


def order_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the fact table into additive totals grouped by `keys`."""
    return order_contributions(fact, *keys).groupBy(*keys).agg(*sum_totals())


def revenue() -> Column:
    """Return revenue from totals, including canceled orders; null if no order has a value."""
    return F.when(F.col("valued_orders") > 0, F.col("value_sum"))


def canceled_revenue() -> Column:
    """Return canceled revenue from totals; null if no canceled order has a value."""
    return F.when(F.col("valued_canceled_orders") > 0, F.col("canceled_value_sum"))


def mean_review() -> Column:
    """Compute the unrounded mean review score of non-canceled orders from totals."""
    return F.try_divide("score_sum", "scored_orders")


def mean_delivery() -> Column:
    """Compute the unrounded mean delivery days of orders with valid timing from totals."""
    return F.try_divide("delivery_ticks", "timed_orders") / TICKS_PER_DAY


def _rounded_delivery() -> Column:
    return rounded_ratio("delivery_ticks", F.col("timed_orders") * TICKS_PER_DAY, 1)


def review_score_mart(totals: DataFrame) -> DataFrame:
    """Build the review score mart from totals per `review_score`."""
    return totals.filter(
        F.col("review_score").isNotNull() & (F.col("orders") > 0)
    ).select(
        "review_score",
        F.col("orders").alias("total_order"),
        F.col("canceled_orders").alias("canceled_order"),
        rounded_percentage("canceled_orders", "orders", 2).alias("canceled_rate"),
        canceled_revenue().alias("canceled_value"),
        revenue().alias("total_revenue"),
        rounded_ratio("value_sum", "valued_orders", 1).alias("avg_monetary"),
        _rounded_delivery().alias("avg_delivery"),
    )


def monthly_mart(totals: DataFrame) -> DataFrame:
    """Build the monthly mart, including order counts, from totals per `order_ym`."""
    return totals.filter(F.col("orders") > 0).select(
        "order_ym",
        "orders",
        rounded_ratio("score_sum", "scored_orders", 2).alias("avg_review"),
        _rounded_delivery().alias("avg_delivery"),
        canceled_revenue().alias("canceled_revenue"),
    )


def agg_review_score(fact: DataFrame) -> DataFrame:
    """Aggregate cancellations, revenue and delivery time per review score, lowest score first."""
    return review_score_mart(order_totals(fact, "review_score")).orderBy("review_score")


def agg_monthly(fact: DataFrame) -> DataFrame:
    """Aggregate mean review, mean delivery time and canceled revenue, sorted by purchase month."""
    return (
        monthly_mart(order_totals(fact, "order_ym")).drop("orders").orderBy("order_ym")
    )


def agg_state(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count the distinct active customers and sellers per state.

    Pass either the fact table and `order_items_geo`, or `active_customers` and `active_sellers`.
    In both cases customers are limited to the period, while sellers count for sales of any date.
    """
    parties = _union_buyers_and_sellers(buyers, sellers).distinct()
    return parties.groupBy("state").agg(
        F.count(F.when(~F.col("is_seller"), F.col("party"))).alias("customer_cnt"),
        F.count(F.when(F.col("is_seller"), F.col("party"))).alias("seller_cnt"),
    )


def state_universe(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the distinct customer and seller states. Takes the same inputs as `agg_state`."""
    return _union_buyers_and_sellers(buyers, sellers).select("state").distinct()


def _union_buyers_and_sellers(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    buyer_df = buyers.select("customer_state", "customer_unique_id", F.lit(False))
    seller_df = sellers.select("seller_state", "seller_id", F.lit(True))
    return (
        buyer_df.union(seller_df)
        .toDF("state", "party", "is_seller")
        .dropna(subset=["state"])
    )


def dim_seller(sellers: DataFrame, zip_coords: DataFrame) -> DataFrame:
    """Build the seller dimension with zip prefix coordinates, which are null when unknown."""
    return (
        sellers.withColumnRenamed("seller_zip_code_prefix", "zip")
        .join(zip_coords, "zip", "left")
        .select("seller_id", "seller_state", "zip", "lat", "lng")
    )
