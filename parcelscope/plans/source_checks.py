"""Data quality checks to run on the source tables before joining them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.times import month_of
from parcelscope.operators.frames import fill_gaps, union_by_name
from parcelscope.operators.keys import (
    profile_key,
    profile_foreign_keys,
    count_rows_per_key,
)
from parcelscope.operators.profile import count_distinct_values
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import (
    APPROVAL,
    ARRIVAL,
    CARRIER,
    ORDER_CHILDREN,
    PURCHASE,
    SOURCES,
)

# (table, columns) pairs that look like keys but are not necessarily unique.
CANDIDATE_KEYS = (
    ("market_orders", ["order_id"]),
    ("order_items", ["order_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("customers", ["customer_id"]),
    ("customers", ["customer_unique_id"]),
    ("sellers", ["seller_id"]),
    ("products", ["product_id"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]),
    ("order_payments", ["order_id"]),
    ("geolocation", ["geolocation_zip_code_prefix"]),
)

# Maps (parent table, parent key) to {child table: foreign key column}.
FOREIGN_KEYS = {
    ("customers", "customer_id"): {"market_orders": "customer_id"},
    ("market_orders", "order_id"): dict.fromkeys(ORDER_CHILDREN, "order_id"),
    ("sellers", "seller_id"): {"order_items": "seller_id"},
    ("products", "product_id"): {"order_items": "product_id"},
    ("category_translation", "product_category_name"): {
        "products": "product_category_name"
    },
    ("geolocation", "geolocation_zip_code_prefix"): {
        "customers": "customer_zip_code_prefix",
        "sellers": "seller_zip_code_prefix",
    },
}


def profile_source_columns(market: Marketplace) -> DataFrame:
    """Return row, non-null and distinct counts for each column of each source table."""
    return union_by_name(
        count_distinct_values(market.table(source)).select(
            F.lit(source).alias("source_name"), "*"
        )
        for source in SOURCES
    )


def profile_source_keys(market: Marketplace) -> DataFrame:
    """Profile the uniqueness of each key in `CANDIDATE_KEYS`."""
    return union_by_name(
        profile_key(market.table(table), key_cols).select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key_cols)).alias("key_name"),
            "*",
        )
        for table, key_cols in CANDIDATE_KEYS
    )


def count_orphans(market: Marketplace) -> DataFrame:
    """Count child rows with no matching parent for each relationship in `FOREIGN_KEYS`."""

    def profile_child_tables(parent: str, parent_key: str) -> DataFrame:
        fk_cols = FOREIGN_KEYS[parent, parent_key]
        child_keys = {
            child: market.table(child).select(name) for child, name in fk_cols.items()
        }
        profiles = profile_foreign_keys(
            market.table(parent).select(parent_key), child_keys
        )
        child_col, *count_cols = profiles.columns
        return profiles.select(
            child_col, F.lit(parent).alias("parent_table"), *count_cols
        )

    return union_by_name(
        profile_child_tables(parent, key) for parent, key in FOREIGN_KEYS
    )


def order_cardinality(market: Marketplace) -> DataFrame:
    """Count the orders that have 0, 1, 2, ... rows in each child table."""
    table_names = ("market_orders", *ORDER_CHILDREN)
    return (
        count_rows_per_key(
            {name: market.table(name).select("order_id") for name in table_names}
        )
        .filter(F.col("market_orders") > 0)
        .unpivot(["key"], ORDER_CHILDREN, "child_table", "rows_per_order")
        .groupBy("child_table", "rows_per_order")
        .agg(F.count("*").alias("orders"), F.min("key").alias("example_order_id"))
    )


def check_milestone_order(orders: DataFrame) -> DataFrame:
    """Count orders per status with missing, out-of-order or in-sequence milestone timestamps."""
    purchase, approval, carrier, arrival = map(
        F.col, (PURCHASE, APPROVAL, CARRIER, ARRIVAL)
    )
    checks = {
        "no_approval": approval.isNull(),
        "no_carrier": carrier.isNull(),
        "no_arrival": arrival.isNull(),
        "approval_before_purchase": approval < purchase,
        "carrier_before_approval": carrier < approval,
        "arrival_before_carrier": arrival < carrier,
        "zero_transit": arrival == carrier,
        "in_sequence": (purchase <= approval)
        & (approval <= carrier)
        & (carrier < arrival),
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    return orders.groupBy("order_status").agg(
        F.count("*").alias("orders"), *count_exprs
    )


def window_coverage(
    orders: DataFrame, reviews: DataFrame, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Count orders, arrivals, reviewed orders and zero-order days per month, filling gaps."""
    reviewed_orders = (
        reviews.select("order_id").distinct().withColumn("has_review", F.lit(True))
    )
    order_date = F.col(PURCHASE).cast("date")
    # Count days with a purchase using a day-of-month bitmask to avoid a distinct count.
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(order_date) - 1)
    monthly_counts = (
        orders.join(reviewed_orders, "order_id", "left")
        .groupBy(
            ((F.year(order_date) - 1970) * 12 + F.month(order_date) - 1).alias(
                "month_number"
            )
        )
        .agg(
            F.count("*").alias("orders"),
            F.count(ARRIVAL).alias("arrived"),
            F.count("has_review").alias("reviewed"),
            F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        )
    )
    month = F.add_months(F.lit("1970-01-01").cast("date"), F.col("month_number"))
    in_window = month_of(month).between(
        f"{period.first_day:%Y-%m}", f"{period.last_day:%Y-%m}"
    )
    return fill_gaps(monthly_counts, [], "month_number").select(
        month_of(month).alias("order_ym"),
        in_window.alias("in_window"),
        "orders",
        "arrived",
        "reviewed",
        (F.dayofmonth(F.last_day(month)) - F.col("active_days")).alias("empty_days"),
    )
