"""Dashboard metrics derived from the order fact table and its marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.functions.numbers import money_sum, percentage
from parcelscope.functions.times import HOURS_PER_DAY, TICKS_PER_DAY
from parcelscope.plans import marts
from parcelscope.rules import BEST_SCORE, WORST_SCORE, distance_tier

EXTRACT_DIMENSIONS = ("order_ym", "customer_state", "review_score")

# Labels used in the extract for rolled-up dimensions and null values.
ALL_LABEL = "(all)"
NONE_LABEL = "(none)"

STAGES = {
    "transit": "transit_day",
    "preprocessing": "preprocessing_day",
    "total": "delivery_days",
}


def build_extract(fact: DataFrame) -> DataFrame:
    """Build a cube over month, state and review score with exact distinct customer counts.

    A plain cube with a distinct count would shuffle every order eight times. Most customers
    appear in a single cell, so their counts are additive. Only customers in multiple cells
    retain their ID and go through the distinct count.
    """
    customer_key = F.col("customer_unique_id")
    # Each customer has at most one row per cell, so window partitions stay small.
    in_multiple_cells = F.count("*").over(Window.partitionBy(customer_key)) > 1
    cells = (
        marts.order_totals(fact, "customer_unique_id", *EXTRACT_DIMENSIONS)
        .withColumn("recurring", F.when(in_multiple_cells, customer_key))
        .groupBy(*EXTRACT_DIMENSIONS, "recurring")
        .agg(
            *marts.sum_totals(),
            (F.count(customer_key) - F.count("recurring")).alias("single"),
        )
    )
    cube = cells.cube(*EXTRACT_DIMENSIONS).agg(
        *marts.sum_totals(),
        (F.sum("single") + F.count_distinct("recurring")).alias("people"),
        *[_dimension_label(name).alias(f"{name}_label") for name in EXTRACT_DIMENSIONS],
    )
    return cube.select(
        *[F.col(f"{name}_label").alias(name) for name in EXTRACT_DIMENSIONS],
        "orders",
        "people",
        "canceled_orders",
        marts.revenue().alias("total_revenue"),
        marts.canceled_revenue().alias("canceled_value"),
        marts.mean_review().alias("avg_review"),
        marts.mean_delivery().alias("avg_delivery"),
    )


def _dimension_label(name: str) -> Column:
    label = F.coalesce(F.col(name).cast("string"), F.lit(NONE_LABEL))
    return F.when(F.grouping(name) == 1, ALL_LABEL).otherwise(label)


def canceled_value_share(review_score_mart: DataFrame) -> DataFrame:
    """Compute each review score's percentage of the total canceled order value."""
    total_canceled = F.sum("canceled_value").over(Window.partitionBy())
    share = percentage("canceled_value", total_canceled).alias("canceled_value_rate")
    return review_score_mart.select("review_score", "canceled_value", share)


def stage_gap(
    fact: DataFrame, low: int = WORST_SCORE, high: int = BEST_SCORE
) -> DataFrame:
    """Compute how much longer each stage takes on average for review score `low` than `high`."""

    def score_mean(column: str, score: int) -> Column:
        return F.avg(F.when(F.col("review_score") == score, F.col(column)))

    stage_means = [
        record(
            stage=F.lit(stage),
            low_mean=score_mean(column, low),
            high_mean=score_mean(column, high),
        )
        for stage, column in STAGES.items()
    ]
    total_gap = score_mean(STAGES["total"], low) - score_mean(STAGES["total"], high)
    return (
        fact.filter(marts.has_valid_timing() & F.col("review_score").isin(low, high))
        .agg(F.array(*stage_means).alias("stages"), total_gap.alias("total_gap"))
        .select(F.inline("stages"), "total_gap")
        .withColumn("gap", F.col("low_mean") - F.col("high_mean"))
        .withColumn("share_pct", percentage("gap", "total_gap"))
        .drop("total_gap")
    )


def approval_time_by_review(fact: DataFrame, best_score: int = BEST_SCORE) -> DataFrame:
    """Compute mean approval time per score and its share of the delivery gap to `best_score`."""
    approval_hours = F.col("approving_time_h")
    # Sum whole numbers to avoid floating-point error, so equal means give a gap of exactly zero.
    scaled_total = (
        approval_hours * TICKS_PER_DAY
        + F.rint(F.col("delivery_days") * TICKS_PER_DAY) * HOURS_PER_DAY
    )
    score_stats = (
        fact.filter(marts.has_valid_timing())
        .dropna(subset=["review_score", "approving_time_h"])
        .groupBy("review_score")
        .agg(
            F.count("*").alias("orders"),
            F.avg(approval_hours).alias("avg_approval_h"),
            (F.avg(scaled_total) / (TICKS_PER_DAY * HOURS_PER_DAY)).alias(
                "avg_total_days"
            ),
        )
    )

    def gap_to_best(column: str) -> Column:
        baseline = F.max(F.when(F.col("review_score") == best_score, F.col(column)))
        return F.col(column) - baseline.over(Window.partitionBy())

    gaps = {
        "gap_h": gap_to_best("avg_approval_h"),
        "total_gap_days": gap_to_best("avg_total_days"),
    }
    share = percentage(F.col("gap_h") / HOURS_PER_DAY, "total_gap_days")
    return score_stats.withColumns(gaps).withColumn("gap_share_pct", share)


def review_extremes_ratio(
    fact: DataFrame, low: int = WORST_SCORE, high: int = BEST_SCORE
) -> DataFrame:
    """Return one row of cancellation rates, delivery times and their ratios for the two scores."""

    def for_score(score: int, measure: Column) -> Column:
        return F.max(F.when(F.col("review_score") == score, measure))

    cancel_pct = percentage("canceled_orders", "orders")
    avg_delivery = marts.mean_delivery()
    return marts.order_totals(fact, "review_score").agg(
        for_score(low, cancel_pct).alias("low_cancel_pct"),
        for_score(high, cancel_pct).alias("high_cancel_pct"),
        F.try_divide(for_score(low, cancel_pct), for_score(high, cancel_pct)).alias(
            "cancel_rate_ratio"
        ),
        for_score(low, avg_delivery).alias("low_delivery"),
        for_score(high, avg_delivery).alias("high_delivery"),
        F.try_divide(for_score(low, avg_delivery), for_score(high, avg_delivery)).alias(
            "delivery_ratio"
        ),
    )


def monthly_recovery(monthly_mart: DataFrame) -> DataFrame:
    """Return the slowest delivery month (earliest on ties) and later months' changes from it."""
    slowest_first = Window.orderBy(F.desc_nulls_last("avg_delivery"), "order_ym")
    peak = F.first(F.struct("order_ym", "avg_delivery", "avg_review")).over(
        slowest_first
    )
    return (
        monthly_mart.withColumn("peak", peak)
        .filter(F.col("peak.avg_delivery").isNotNull())
        .filter(F.col("order_ym") >= F.col("peak.order_ym"))
        .select(
            "order_ym",
            "avg_delivery",
            "avg_review",
            F.round(F.col("avg_delivery") - F.col("peak.avg_delivery"), 1).alias(
                "delivery_change"
            ),
            F.round(F.col("avg_review") - F.col("peak.avg_review"), 2).alias(
                "review_change"
            ),
        )
    )


def distance_tier_summary(fact: DataFrame) -> DataFrame:
    """Compute order count, mean delivery time and mean review score per distance tier."""
    tiered = fact.withColumn("tier", distance_tier("distance_km"))
    return marts.order_totals(tiered, "tier").select(
        "tier",
        "orders",
        marts.mean_delivery().alias("avg_delivery"),
        marts.mean_review().alias("avg_review"),
    )


def state_late_rate(fact: DataFrame) -> DataFrame:
    """Compute late and prolonged delivery rates among arrived orders per customer state."""
    return (
        fact.dropna(subset=["customer_state"])
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            F.count("estimate_diff").alias("arrived"),
            F.sum("is_late").alias("late_orders"),
            F.sum("is_prolonged").alias("prolonged_orders"),
        )
        .withColumn("late_pct", percentage("late_orders", "arrived"))
        .withColumn("prolonged_pct", percentage("prolonged_orders", "arrived"))
    )


def payment_summary(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute total payments and the average per paid order for each customer state."""
    order_payments = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return (
        fact.dropna(subset=["customer_state"])
        .join(order_payments, "order_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("orders"),
            F.count("paid").alias("paid_orders"),
            money_sum("paid").alias("total_paid"),
        )
        .withColumn(
            "avg_paid", F.try_divide(F.col("total_paid").cast("double"), "paid_orders")
        )
    )
