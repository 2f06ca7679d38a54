"""Analysis of distance versus delivery time. Item inputs come from `items.located_items`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.bins import bin_by_width
from parcelscope.functions.numbers import rounded_percentage
from parcelscope.functions.times import mean_days
from parcelscope.operators.correlation import pearson, spearman
from parcelscope.operators.density import kernel_density, zero_below
from parcelscope.operators.distribution import BOX_COLUMNS, Distribution
from parcelscope.operators.frames import with_all_groups
from parcelscope.operators.histogram import histogram, right_closed_counts
from parcelscope.plans.geography import CUSTOMER_POINT, SELLER_POINT
from parcelscope.plans.items import COHORTS, DURATIONS, ITEM_KEY, explode_cohorts
from parcelscope.rules import distance_tier

DISTANCE = "distance_km"

# Bin width in km used to find the modal distance.
MODAL_BIN_KM = 100

# Histogram bin width in km per cohort. Items beyond the first bin count as long-distance.
HISTOGRAM_BIN_KM = {"all": 100, "slow": 300}

# Bin width and maximum distance for reporting mean transit time.
TRANSIT_BIN_KM = 250
TRANSIT_BINS_END_KM = 3250

# Scaled density values below this threshold are set to 0.
SCALED_DENSITY_FLOOR = 1e-9


def _histogram_bin_km() -> Column:
    return F.when(F.col("cohort") == "slow", HISTOGRAM_BIN_KM["slow"]).otherwise(
        HISTOGRAM_BIN_KM["all"]
    )


def item_distance(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each item's seller and customer coordinates, distance, bin and any `extra_cols`."""
    bin_number = bin_by_width(DISTANCE, MODAL_BIN_KM).alias("distance_bin")
    return items.select(
        *ITEM_KEY, *SELLER_POINT, *CUSTOMER_POINT, DISTANCE, bin_number, *extra_cols
    )


def cohort_box_stats(items: DataFrame) -> DataFrame:
    """Compute exact box plot statistics for distance and each duration, per cohort."""
    unpivoted = explode_cohorts(items).unpivot(
        ["cohort"], [*DURATIONS, DISTANCE], "measure", "value"
    )
    box_stats = Distribution(unpivoted, "value", ["cohort", "measure"]).box_stats()
    return box_stats.select("cohort", "measure", "n", *BOX_COLUMNS)


def distance_box_stats(items: DataFrame) -> DataFrame:
    """Compute exact distance box plot statistics for each cohort with known distances."""
    box_stats = Distribution(explode_cohorts(items), DISTANCE, ["cohort"]).box_stats()
    return box_stats.select("cohort", "n", *BOX_COLUMNS)


def median_distance(box_stats: DataFrame) -> DataFrame:
    """Return each cohort's median from `distance_box_stats`, rounded half-even to whole km."""
    return box_stats.select("cohort", F.rint("median").alias("median_km"))


def distance_bin_counts(items: DataFrame) -> DataFrame:
    """Count items per cohort and (lo, hi] bin; `is_modal` flags the mode (lowest bin on ties)."""
    counts = right_closed_counts(
        explode_cohorts(items), DISTANCE, ["cohort"], MODAL_BIN_KM
    )
    rank_window = Window.partitionBy("cohort").orderBy(F.desc("n"), "lo")
    return counts.withColumn("is_modal", F.row_number().over(rank_window) == 1)


def modal_distance_bin(bin_counts: DataFrame) -> DataFrame:
    """Return each cohort's modal bin from `distance_bin_counts`."""
    modal_bins = bin_counts.filter("is_modal").select("cohort", "lo", "hi", "n")
    return modal_bins.toDF("cohort", "modal_lo", "modal_hi", "modal_items")


def distance_share(items: DataFrame) -> DataFrame:
    """Compute the long-distance share per cohort. Null distances count only in the denominator."""
    counts = (
        explode_cohorts(items)
        .groupBy("cohort")
        .agg(
            F.count("*").alias("item_cnt"),
            F.count(DISTANCE).alias("measured"),
            F.count_if(F.col(DISTANCE) >= _histogram_bin_km()).alias("items_over"),
        )
    )
    return with_all_groups(counts, "cohort", COHORTS, counts=counts.columns[1:]).select(
        "cohort",
        "item_cnt",
        "measured",
        _histogram_bin_km().alias("limit_km"),
        "items_over",
        rounded_percentage("items_over", "item_cnt", 2, half_even=True).alias(
            "over_pct"
        ),
    )


def compare_cohorts(
    shares: DataFrame, box_stats: DataFrame, bin_counts: DataFrame
) -> DataFrame:
    """Compare all items with slow items by count, median, modal bin and long-distance share."""
    return (
        shares.join(median_distance(box_stats), "cohort", "left")
        .join(modal_distance_bin(bin_counts), "cohort", "left")
        .select(
            "cohort",
            "item_cnt",
            "measured",
            "median_km",
            "modal_lo",
            "modal_hi",
            "modal_items",
            "limit_km",
            "items_over",
            "over_pct",
        )
    )


def distance_histogram(items: DataFrame) -> DataFrame:
    """Compute the distance histogram for each cohort."""
    return histogram(explode_cohorts(items), DISTANCE, ["cohort"], _histogram_bin_km())


def distance_density(items: DataFrame) -> DataFrame:
    """Compute each cohort's kernel density estimate of distance, scaled to its histogram area."""
    densities = kernel_density(explode_cohorts(items), DISTANCE, ["cohort"], margin=0)
    scaled = zero_below(
        F.col("density") * F.col("n") * _histogram_bin_km(), SCALED_DENSITY_FLOOR
    )
    return densities.select("cohort", "i", "x", scaled.alias("scaled_density"))


def with_transit_bin(items: DataFrame) -> DataFrame:
    """Add the 1-based distance `bin` used to report transit time, with bounds `lo` and `hi`."""
    bin_number = bin_by_width(DISTANCE, TRANSIT_BIN_KM, TRANSIT_BINS_END_KM)
    return items.withColumns(
        {
            "bin": bin_number,
            "lo": (bin_number - 1) * TRANSIT_BIN_KM,
            "hi": bin_number * TRANSIT_BIN_KM,
        }
    )


def transit_by_distance(items: DataFrame) -> DataFrame:
    """Compute item count and mean transit time per (lo, hi] distance bin, including empty bins."""
    bin_stats = (
        with_transit_bin(items)
        .groupBy("lo")
        .agg(F.count("*").alias("n"), mean_days("transit").alias("avg_transit"))
    )
    all_bins = with_all_groups(
        bin_stats, "lo", range(0, TRANSIT_BINS_END_KM, TRANSIT_BIN_KM), ["n"]
    )
    return all_bins.select(
        "lo", (F.col("lo") + TRANSIT_BIN_KM).alias("hi"), "n", "avg_transit"
    )


def pearson_distance_transit(items: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation `r` of distance and transit time."""
    return _format_correlation("r", pearson(items, DISTANCE, "transit"))


def spearman_distance_transit(items: DataFrame) -> DataFrame:
    """Return one row with the Spearman rank correlation `rho` of distance and transit time."""
    return _format_correlation("rho", spearman(items, DISTANCE, "transit"))


def _format_correlation(name: str, result: DataFrame) -> DataFrame:
    rounded = F.bround("correlation", 2).alias(f"{name}_rounded")
    return result.select("n", F.col("correlation").alias(name), rounded)


def distance_band_anomaly(items: DataFrame) -> DataFrame:
    """Compute the ratio of slow-item to overall mean transit time for the mid and long tiers."""
    is_slow = F.col("is_slow") == 1
    tier_stats = items.groupBy(distance_tier(DISTANCE).alias("band")).agg(
        F.count("*").alias("n"),
        F.count_if(is_slow).alias("n_slow"),
        mean_days("transit").alias("avg_transit"),
        mean_days(F.when(is_slow, F.col("transit"))).alias("slow_avg_transit"),
    )
    bands = with_all_groups(tier_stats, "band", ["mid", "long"], counts=["n", "n_slow"])
    return bands.withColumn("ratio", F.try_divide("slow_avg_transit", "avg_transit"))
