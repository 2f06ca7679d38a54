"""Delivery stage durations and their relationship to review scores."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import rounded_percentage
from parcelscope.functions.times import epoch_seconds, mean_days
from parcelscope.operators.density import (
    binned_kernel_density,
    kernel_density,
    zero_below,
)
from parcelscope.operators.distribution import (
    BOX_COLUMNS,
    Distribution,
    score_box_stats,
)
from parcelscope.operators.frames import create_literal_frame, merge_single_row_frames
from parcelscope.operators.profile import describe, count_non_nulls
from parcelscope.plans.geography import with_area_points
from parcelscope.plans.items import COHORTS, DURATIONS, slow_flag, explode_cohorts
from parcelscope.rules import DELIVERY_BIN_EDGES, DELIVERY_BIN_LABELS
from parcelscope.sources.schemas import ORDER_TIMES

CURVE_DURATIONS = ["delay", "deliver", "transit"]

# Curves extend CURVE_MARGIN bandwidths past the data; densities below DENSITY_FLOOR are set to 0.
CURVE_MARGIN = 3
DENSITY_FLOOR = 1e-12

ONE_MINUTE_IN_DAYS = 1 / (24 * 60)


def duration_means(items: DataFrame) -> DataFrame:
    """Return a single row with the item count and the mean of each duration."""
    mean_exprs = [mean_days(name).alias(name) for name in DURATIONS]
    return items.agg(F.count("*").alias("item_cnt"), *mean_exprs)


def duration_density(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute exact kernel density curves for item delay, delivery time and transit time.

    `df` has one row per item, or one row per order with `weight` naming the item count column.
    """
    durations = df.unpivot(
        [weight] if weight else [], CURVE_DURATIONS, "series", "days"
    )
    return _format_density_curves(
        kernel_density(
            durations, "days", ["series"], margin=CURVE_MARGIN, weight=weight
        )
    )


def approximate_duration_density(items: DataFrame) -> DataFrame:
    """Approximate `duration_density` using one-minute bins, which is accurate enough to plot."""
    durations = items.unpivot([], CURVE_DURATIONS, "series", "days")
    curves = binned_kernel_density(
        durations,
        "days",
        ["series"],
        margin=CURVE_MARGIN,
        cell_width=ONE_MINUTE_IN_DAYS,
    )
    return _format_density_curves(curves)


def transit_density_by_lateness(orders: DataFrame) -> DataFrame:
    """Compute transit time densities for late and on-time orders, each normalized to area 1."""
    series = F.when(F.col("is_late") == 1, "late").otherwise("on_time")
    labelled_orders = orders.withColumn("series", series)
    return _format_density_curves(
        kernel_density(labelled_orders, "transit", ["series"], margin=CURVE_MARGIN)
    )


def _format_density_curves(curves: DataFrame) -> DataFrame:
    density = zero_below(F.col("density"), DENSITY_FLOOR)
    return curves.select("series", "i", "x", density.alias("density"))


def describe_items(clean_items: DataFrame) -> DataFrame:
    """Compute summary statistics for each item measure, with timestamps as epoch seconds."""
    numeric_cols = ["price", "freight_value", "item_value", "review_score", *DURATIONS]
    timestamp_exprs = {name: epoch_seconds(name) for name in ORDER_TIMES}
    return describe(
        clean_items, timestamp_exprs | {name: F.col(name) for name in numeric_cols}
    )


def profile_columns(clean_items: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Count non-null values per cohort for each item column and the customer coordinates."""
    geocoded_items = with_area_points(clean_items, geolocation, ["customer"])
    return count_non_nulls(
        explode_cohorts(geocoded_items).drop("is_slow"), "cohort", COHORTS
    )


def stage_means_by_review(clean_items: DataFrame) -> DataFrame:
    """Compute item-weighted mean stage durations per review score, including fractional scores."""
    mean_exprs = [
        mean_days(name).alias(name) for name in ("deliver", "preprocessing", "transit")
    ]
    reviewed_items = clean_items.filter(F.col("review_score").isNotNull())
    return reviewed_items.groupBy("review_score").agg(
        F.count("*").alias("item_cnt"), *mean_exprs
    )


def delivery_bins(spark: SparkSession) -> DataFrame:
    """Build a lookup table with the number, edges and label of each delivery time bin."""
    labelled_edges = zip(pairwise(DELIVERY_BIN_EDGES), DELIVERY_BIN_LABELS, strict=True)
    bins = [
        {"bin": bin_number, "lo": lo, "hi": hi, "label": label}
        for bin_number, ((lo, hi), label) in enumerate(labelled_edges, start=1)
    ]
    return create_literal_frame(spark, bins, "bin int, lo int, hi int, label string")


def review_by_delivery_bin(orders: DataFrame) -> DataFrame:
    """Compute review mean and box plot statistics per delivery time bin, including empty bins."""
    box_stats = score_box_stats(orders, "review_score", ["deliver_bin"])
    column_renames = {"deliver_bin": "bin", "rows": "orders", "mean": "avg_review"}
    return (
        delivery_bins(orders.sparkSession)
        .join(box_stats.withColumnsRenamed(column_renames), "bin", "left")
        .fillna(0, ["orders", "n", "n_outliers"])
        .select("bin", "lo", "hi", "label", "orders", "n", "avg_review", *BOX_COLUMNS)
    )


def late_share(orders: DataFrame) -> DataFrame:
    """Return a single row with the total order count, late order count and late percentage."""
    return orders.agg(*_late_share_aggregates())


def _late_share_aggregates() -> tuple[Column, Column, Column]:
    order_count = F.count("*")
    late_count = F.count_if(F.col("is_late") == 1)
    late_pct = rounded_percentage(late_count, order_count, 1, half_even=True)
    return (
        order_count.alias("orders"),
        late_count.alias("late_orders"),
        late_pct.alias("late_pct"),
    )


def late_vs_on_time(orders: DataFrame) -> DataFrame:
    """Compare late and on-time orders by share, mean review score and mean delivery time."""
    group_stats = orders.groupBy("is_late").agg(
        F.count("*").alias("orders"),
        F.avg("review_score").alias("avg_review"),
        mean_days("deliver").alias("avg_deliver"),
    )
    share_pct = rounded_percentage("orders", "both_groups", 1, half_even=True)
    return group_stats.withColumn(
        "both_groups", F.sum("orders").over(Window.partitionBy())
    ).select(
        "is_late", "orders", share_pct.alias("share_pct"), "avg_review", "avg_deliver"
    )


def headline_metrics(
    wide_items: DataFrame, clean_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return a single row of record counts and late order, slow order and transit metrics."""
    is_late = F.col("is_late") == 1
    is_slow = slow_flag() == 1
    review_score = F.col("review_score")
    order_metrics = orders.agg(
        *_late_share_aggregates(),
        F.avg(F.when(~is_late, review_score)).alias("on_time_review"),
        F.avg(F.when(is_late, review_score)).alias("late_review"),
        F.count_if(is_slow).alias("slow_orders"),
        F.try_divide(mean_days("transit"), mean_days("deliver")).alias("transit_share"),
    )
    slow_orders = orders.filter(is_slow).withColumn("cohort", F.lit("slow"))
    median_review = Distribution(slow_orders, review_score, ["cohort"]).quantiles(
        {"median": 0.5}
    )
    summary = merge_single_row_frames(
        wide_items.agg(F.count("*").alias("wide_items")),
        clean_items.agg(F.count("*").alias("clean_items")),
        order_metrics,
        median_review.agg(F.max("median").alias("slow_median_review")),
    )
    return summary.select(*summary.drop("transit_share").columns, "transit_share")
