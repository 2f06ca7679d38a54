"""Repurchase rates over time for buyer cohorts defined by first-order attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.plans.dashboard import NONE_LABEL
from parcelscope.plans.rfm import CUSTOMER_KEY, is_purchase
from parcelscope.rules import OBSERVATION_PERIOD

FACTORS = ("review_score", "is_late", "order_ym")
COHORT_KEYS = ["factor", "cohort"]


def repurchase_cohorts(
    fact: DataFrame, as_of: date = OBSERVATION_PERIOD.last_day, step_days: int = 30
) -> DataFrame:
    """Compute the Kaplan-Meier repurchase rate per cohort and horizon, ignoring same-day repeats.

    Buyers who have not repurchased are right-censored at `as_of` to avoid understating the rate
    for recent cohorts. Each window partition holds at most one row per calendar day.
    """
    days = F.col("days")
    horizon = F.col("horizon_days")
    step = F.lit(step_days)
    cohort_window = Window.partitionBy(*COHORT_KEYS)
    labels = [
        F.coalesce(F.col(x).cast("string"), F.lit(NONE_LABEL)).alias(x) for x in FACTORS
    ]
    survival = F.when(
        days <= horizon, 1 - F.col("returned") / F.col("observed")
    ).otherwise(1.0)
    return (
        _time_to_repurchase(fact, as_of)
        .unpivot(["days", "came_back"], labels, *COHORT_KEYS)
        .groupBy(*COHORT_KEYS, "days")
        .agg(F.count("*").alias("people"), F.count_if("came_back").alias("returned"))
        .withColumn(
            "observed", F.sum("people").over(cohort_window.orderBy(days.desc()))
        )
        .withColumn("longest", F.max(days).over(cohort_window))
        .filter(F.col("longest") >= step_days)
        .withColumn("horizon_days", F.explode(F.sequence(step, "longest", step)))
        .groupBy(*COHORT_KEYS, horizon)
        .agg(
            F.sum("people").alias("people"),
            F.sum(F.when(days >= horizon, F.col("people")).otherwise(0)).alias(
                "at_risk"
            ),
            F.sum(F.when(days <= horizon, F.col("returned")).otherwise(0)).alias(
                "returned"
            ),
            (1 - F.product(survival)).alias("repurchase_rate"),
        )
    )


def _time_to_repurchase(fact: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's first-order factors and the `days` until their first repurchase.

    Without a repurchase, `came_back` is false and `days` is measured up to `as_of`.
    """
    window = Window.partitionBy(CUSTOMER_KEY).orderBy("day")
    return (
        fact.filter(is_purchase() & F.col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY, F.col("order_purchase_ts").cast("date").alias("day"))
        .agg(F.min(F.struct("order_purchase_ts", "order_id", *FACTORS)).alias("first"))
        .withColumns(
            {"visit": F.row_number().over(window), "next": F.lead("day").over(window)}
        )
        .filter(F.col("visit") == 1)
        .select(
            "first.*",
            F.datediff(F.coalesce("next", F.lit(as_of)), "day").alias("days"),
            F.col("next").isNotNull().alias("came_back"),
        )
    )
