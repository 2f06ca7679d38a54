"""Transit time baselines and alert thresholds by route and season.

Each month's baselines use only deliveries completed before that month began. This prevents data
leakage: a shipment is never evaluated against its own outcome or any later data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.functions.times import days_between, add_days
from parcelscope.operators.distribution import QUARTILES, WHISKER_IQR_MULTIPLIER
from parcelscope.rules import DELIVERED, SLOW_DAYS, distance_tier
from parcelscope.sources.schemas import ARRIVAL, CARRIER, PURCHASE

# Number of preceding months of deliveries included in each baseline.
LOOKBACK_MONTHS = 24

# Weight of the parent level, in equivalent deliveries, when blended with a group's baseline.
PARENT_WEIGHT = 10.0

# Added to the upper fence so that even a route with no variance has some tolerance.
GRACE_DAYS = 1.0

# Flag a delayed shipment this many days before the slow threshold, while there is time to act.
WARNING_DAYS = 3

# Transit times are bucketed into this many steps per day to limit distinct values per group.
STEPS_PER_DAY = 4

COUNT_KEYS = {
    "group": "string",
    "norm_level": "string",
    "arrived": "int",
    "days": "double",
}
BASELINE_DAY_COLUMNS = ("usual_days", "limit_days")
BASELINE_COLUMNS = {
    "norm_level": "string",
    "norm_orders": "bigint",
    **dict.fromkeys(BASELINE_DAY_COLUMNS, "double"),
}


def _month_number(timestamp_col: str) -> Column:
    """Convert a timestamp to a sequential month index."""
    date = F.col(timestamp_col).cast("date")
    return F.year(date) * 12 + F.month(date)


def _season() -> Column:
    return F.quarter(F.col(CARRIER).cast("date"))


def _group_keys_by_level() -> dict[str, Column]:
    """Return the grouping key for each level, coarsest first. A key is null if the group is unknown."""
    route = F.concat("seller_state", F.lit(">"), "customer_state")
    return {
        "overall": F.lit("all"),
        "distance_tier": distance_tier("distance_km"),
        "route": route,
        "route_season": F.concat(route, F.lit(" Q"), _season().cast("string")),
    }


def transit_counts(shipments_df: DataFrame) -> DataFrame:
    """Count deliveries by level, group, arrival month and transit days. The counts are additive."""
    groups = [
        record(norm_level=F.lit(level), group=key)
        for level, key in _group_keys_by_level().items()
    ]
    transit_days = (
        F.ceil(days_between(CARRIER, ARRIVAL) * STEPS_PER_DAY) / STEPS_PER_DAY
    )
    return (
        shipments_df.filter(
            (F.col("order_status") == DELIVERED) & (F.col(CARRIER) < F.col(ARRIVAL))
        )
        .withColumns({"days": transit_days, "arrived": _month_number(ARRIVAL)})
        .select("days", "arrived", F.inline(F.array(*groups)))
        .dropna(subset=["group"])
        .groupBy(*COUNT_KEYS)
        .agg(F.count("*").alias("n"))
    )


def compute_monthly_baselines(counts_df: DataFrame) -> DataFrame:
    """Compute the typical transit time and its upper limit for each level, group and month.

    These are the median and the upper box-plot fence plus `GRACE_DAYS`. Unlike the mean and
    standard deviation, quartiles are robust to the outliers the baseline is meant to detect.
    """
    arrival_month = F.col("arrived")
    quartiles = F.percentile("days", list(QUARTILES.values()), F.col("n"))
    tolerance = WHISKER_IQR_MULTIPLIER * (quartiles[2] - quartiles[0]) + GRACE_DAYS
    return (
        counts_df.withColumn(
            "month",
            F.explode(F.sequence(arrival_month + 1, arrival_month + LOOKBACK_MONTHS)),
        )
        .groupBy("group", "norm_level", "month")
        .agg(
            F.sum("n").alias("norm_orders"),
            quartiles[1].alias("usual_days"),
            (quartiles[2] + tolerance).alias("limit_days"),
        )
    )


def with_baseline(
    shipments_df: DataFrame,
    baselines_df: DataFrame,
    parent_weight: float = PARENT_WEIGHT,
) -> DataFrame:
    """Add `season` (the handover quarter) and `BASELINE_COLUMNS`, which are null without history.

    Each level's baseline is shrunk towards its parent's, with less shrinkage for larger samples.
    `norm_level` and `norm_orders` describe the most specific level that has any deliveries.
    """
    null_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in BASELINE_COLUMNS.items()
    }
    handover_cols = {"season": _season(), "month": _month_number(CARRIER)}
    enriched_df = shipments_df.withColumns(handover_cols | null_cols)
    level_stats = F.col("own")
    weight = level_stats["norm_orders"] / (level_stats["norm_orders"] + parent_weight)
    blended_cols = {
        name: F.coalesce(level_stats[name], name) for name in BASELINE_COLUMNS
    } | {
        name: F.coalesce(
            F.col(name) + weight * (level_stats[name] - F.col(name)),
            level_stats[name],
            name,
        )
        for name in BASELINE_DAY_COLUMNS
    }
    for level, key in _group_keys_by_level().items():
        level_df = baselines_df.filter(F.col("norm_level") == level)
        level_df = level_df.select(
            "group", "month", F.struct(*BASELINE_COLUMNS).alias("own")
        )
        joined_df = enriched_df.withColumn("group", key).join(
            level_df, ["group", "month"], "left"
        )
        enriched_df = joined_df.withColumns(blended_cols).drop("group", "own")
    return enriched_df.drop("month")


def filter_missing_baseline(
    shipments_df: DataFrame, baselines_df: DataFrame
) -> DataFrame:
    """Return shipments whose handover month has no baseline."""
    return shipments_df.join(
        baselines_df, _month_number(CARRIER) == F.col("month"), "left_anti"
    )


def slow_threshold_time() -> Column:
    """Return the time at which an undelivered order is classified as slow."""
    return add_days(PURCHASE, F.lit(SLOW_DAYS))


def with_alert_time(enriched_df: DataFrame) -> DataFrame:
    """Add the alert time `flagged_at` and its `reason` to the output of `with_baseline`.

    A shipment is flagged if it is still undelivered at its baseline limit. That is too late for
    remote routes or late handovers, so it is also flagged, as `running_out`, once it exceeds the
    typical transit time and at most `WARNING_DAYS` remain before the slow threshold.
    """
    limit_time = add_days(CARRIER, F.col("limit_days"))
    expected_arrival = add_days(CARRIER, F.coalesce("usual_days", F.lit(0)))
    warning_time = F.greatest(
        expected_arrival, add_days(slow_threshold_time(), F.lit(-WARNING_DAYS))
    )
    reason = F.when(limit_time <= warning_time, "beyond_norm").otherwise("running_out")
    return enriched_df.withColumns(
        {"flagged_at": F.least(limit_time, warning_time), "reason": reason}
    )
