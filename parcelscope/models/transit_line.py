"""Linear regression of transit time on distance, with prediction error by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.rules import distance_tier


def transit_distance_model(items_df: DataFrame) -> DataFrame:
    """Fit one least-squares regression of transit on distance and report RMSE by tier and `is_slow`.

    The group means and (co)variances determine both the overall fit and each group's error, so
    the input is scanned once. The unpartitioned windows cover at most eight rows, one per group.
    """
    distance_km = F.col("distance_km")
    transit_days = F.col("transit")
    group_stats_df = (
        items_df.filter(distance_km.isNotNull())
        .groupBy(distance_tier(distance_km).alias("tier"), "is_slow")
        .agg(
            F.count("*").alias("n"),
            F.avg(distance_km).alias("avg_km"),
            F.avg(transit_days).alias("avg_transit"),
            F.var_pop(distance_km).alias("km_variance"),
            F.var_pop(transit_days).alias("transit_variance"),
            F.covar_pop(distance_km, transit_days).alias("covariance"),
            F.min(distance_km).alias("min_km"),
            F.max(distance_km).alias("max_km"),
        )
    )
    global_window = Window.partitionBy()

    def weighted_mean(measure: Column) -> Column:
        return F.sum(F.col("n") * measure).over(global_window) / F.sum("n").over(
            global_window
        )

    avg_km = F.col("avg_km")
    avg_transit = F.col("avg_transit")
    slope = F.col("slope")
    km_deviation = avg_km - F.col("overall_km")
    transit_deviation = avg_transit - F.col("overall_transit")
    fitted_slope = F.try_divide(
        weighted_mean(F.col("covariance") + km_deviation * transit_deviation),
        weighted_mean(F.col("km_variance") + km_deviation * km_deviation),
    )
    distances_vary = F.min("min_km").over(global_window) < F.max("max_km").over(
        global_window
    )
    intercept = F.col("overall_transit") - slope * F.col("overall_km")
    expected_transit = intercept + slope * avg_km
    residual_variance = (
        F.col("transit_variance")
        - 2 * slope * F.col("covariance")
        + slope * slope * F.col("km_variance")
    )
    mse = F.greatest(residual_variance, F.lit(0.0)) + F.pow(
        avg_transit - expected_transit, 2
    )
    return (
        group_stats_df.withColumns(
            {
                "overall_km": weighted_mean(avg_km),
                "overall_transit": weighted_mean(avg_transit),
            }
        )
        .withColumn("slope", F.when(distances_vary, fitted_slope))
        .filter(slope.isNotNull())
        .select(
            "tier",
            "is_slow",
            "n",
            "avg_transit",
            expected_transit.alias("expected_transit"),
            F.sqrt(mse).alias("rmse"),
            intercept.alias("intercept"),
            "slope",
        )
    )
