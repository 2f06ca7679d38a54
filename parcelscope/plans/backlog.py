"""Daily order backlog by delivery stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.plans.dashboard import NONE_LABEL
from parcelscope.rules import (
    CANCELED,
    DELIVERED,
    OBSERVATION_PERIOD,
    UNAVAILABLE,
    Period,
)
from parcelscope.sources.schemas import APPROVAL, ARRIVAL, CARRIER, ESTIMATE, PURCHASE

COHORT_KEYS = ["customer_state", "stage", "purchased"]


def daily_stage_backlog(
    orders: DataFrame, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Compute open order counts and ages per day, customer state and stage.

    Expects the output of `fact.placed_orders`. Instead of being exploded into one row per open
    day, each order emits +1 on entering a stage and -1 on leaving it. These deltas are aggregated
    by purchase date, so later steps scale with the period length rather than the order count.
    """
    cohort_window = Window.partitionBy(*COHORT_KEYS).orderBy("day")
    age_days = F.datediff("backlog_date", "purchased")
    return (
        _backlog_deltas(orders, period)
        .groupBy(*COHORT_KEYS, "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
        .withColumns(
            {name: F.sum(name).over(cohort_window) for name in ("open", "overdue")}
        )
        .withColumn("last_day", F.date_sub(F.lead("day").over(cohort_window), 1))
        .filter(F.col("open") > 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "day")))
        )
        .withColumn("backlog_date", F.date_add("day", "offset"))
        .groupBy("backlog_date", "customer_state", "stage")
        .agg(
            F.sum("open").alias("orders"),
            F.sum("overdue").alias("overdue_orders"),
            (F.sum(F.col("open") * age_days) / F.sum("open")).alias("avg_age_days"),
            F.max(age_days).alias("max_age_days"),
        )
    )


def _backlog_deltas(orders: DataFrame, period: Period) -> DataFrame:
    """Return dated deltas to the `open` and `overdue` counts for each order and stage."""
    cutoff = F.date_add(F.lit(period.last_day), 1)
    status = F.col("order_status")

    def capped_date(timestamp_col: str) -> Column:
        return F.least(F.col(timestamp_col).cast("date"), cutoff)

    def build_interval(stage: str, start_col: str, *end_cols: str) -> Column:
        start = F.greatest(capped_date(PURCHASE), capped_date(start_col))
        return record(
            stage=F.lit(stage),
            start=start,
            end=F.least(cutoff, *map(capped_date, end_cols)),
        )

    def build_delta(day: Column | str, open_delta: int, overdue_delta: int) -> Column:
        return record(day=day, open=F.lit(open_delta), overdue=F.lit(overdue_delta))

    intervals = F.array(
        build_interval("approval", PURCHASE, APPROVAL, CARRIER, ARRIVAL),
        build_interval("preprocessing", APPROVAL, CARRIER, ARRIVAL),
        build_interval("transit", CARRIER, ARRIVAL),
    )
    overdue_from = F.least(
        F.greatest(F.date_add(capped_date(ESTIMATE), 1), "start"), "end"
    )
    deltas = F.array(
        build_delta("start", 1, 0),
        build_delta(overdue_from, 0, 1),
        build_delta("end", -1, -1),
    )
    missing_arrival = (status == DELIVERED) & F.col(ARRIVAL).isNull()
    return (
        orders.filter(~status.isin(CANCELED, UNAVAILABLE) & ~missing_arrival)
        .fillna(NONE_LABEL, ["customer_state"])
        .select(
            "customer_state",
            capped_date(PURCHASE).alias("purchased"),
            ESTIMATE,
            F.inline(intervals),
        )
        .filter(F.col("start") < F.col("end"))
        .select(*COHORT_KEYS, F.inline(deltas))
    )
