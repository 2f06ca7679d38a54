"""Customer states compared by transit time, distance, reviews and their need for a hub."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.functions.times import SECONDS_PER_DAY, mean_days
from parcelscope.operators.density import kernel_density, zero_below
from parcelscope.operators.distribution import BOX_COLUMNS, Distribution
from parcelscope.operators.histogram import bin_edges
from parcelscope.operators.ranking import rank_summary, rank_top_n
from parcelscope.operators.staging import materialize
from parcelscope.plans.distance import HISTOGRAM_BIN_KM, DISTANCE, SCALED_DENSITY_FLOOR

STATE = "customer_state"
TOP_STATES = 10

# All states use the bins of the slow-item histogram so that their charts are comparable.
STATE_HISTOGRAM_BIN_KM = HISTOGRAM_BIN_KM["slow"]

# State lists for the marker maps: list name -> (rank column, number of states).
STATE_LISTS = {
    "Fast_States": ("fast_rank", 6),
    "Slow_States": ("slow_rank", 6),
    "Fastest_Ten": ("fast_rank", 10),
    "Remote_States": ("remote_rank", 8),
}

APPROX_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _drop_null_states(df: DataFrame) -> DataFrame:
    return df.filter(F.col(STATE).isNotNull())


def states_by_transit(clean_items: DataFrame) -> DataFrame:
    """Rank states by mean transit time, fastest first, with exact box plot statistics."""
    total_seconds = F.sum(F.rint(F.col("value") * SECONDS_PER_DAY) * F.col("weight"))
    exact_mean = (total_seconds / F.sum("weight") / SECONDS_PER_DAY).alias(
        "avg_transit"
    )
    box_stats = Distribution(clean_items, "transit", [STATE]).box_stats(exact_mean)
    ranked = rank_summary(box_stats, "state_rank", "avg_transit", STATE)
    return ranked.select(STATE, "state_rank", "n", "avg_transit", *BOX_COLUMNS)


def states_by_distance(geocoded_items: DataFrame) -> DataFrame:
    """Rank states by mean distance, longest first."""
    states = (
        _drop_null_states(geocoded_items)
        .groupBy(STATE)
        .agg(
            F.count("*").alias("item_cnt"),
            F.count(DISTANCE).alias("measured"),
            F.avg(DISTANCE).alias("avg_distance"),
        )
    )
    return _rank_by_distance_desc(states, "state_rank").select(
        STATE, "state_rank", *states.columns[1:]
    )


def _rank_by_distance_desc(states: DataFrame, rank_col: str) -> DataFrame:
    return rank_summary(states, rank_col, F.desc_nulls_last("avg_distance"), STATE)


def fast_slow_states(geocoded_items: DataFrame, state_coords: DataFrame) -> DataFrame:
    """Return the states in each of `STATE_LISTS` with `state_coords` (`state`, `lat`, `lng`)."""
    states = (
        _drop_null_states(geocoded_items)
        .groupBy(STATE)
        .agg(
            mean_days("transit").alias("avg_transit"),
            F.avg(DISTANCE).alias("avg_distance"),
        )
    )
    states = rank_summary(states, "fast_rank", "avg_transit", STATE)
    states = rank_summary(states, "slow_rank", F.desc("avg_transit"), STATE)
    states = _rank_by_distance_desc(states, "remote_rank").withColumn(
        "remote_rank", F.when(F.col("avg_distance").isNotNull(), F.col("remote_rank"))
    )
    list_entries = [
        record(
            category=F.lit(name),
            list_rank=F.when(F.col(rank_col) <= limit, F.col(rank_col)),
        )
        for name, (rank_col, limit) in STATE_LISTS.items()
    ]
    return (
        states.select(
            "*", F.col(STATE).alias("state"), F.inline(F.array(*list_entries))
        )
        .filter(F.col("list_rank").isNotNull())
        .join(state_coords, "state", "left")
        .select(
            "category",
            "state",
            "list_rank",
            "avg_transit",
            "avg_distance",
            "lat",
            "lng",
        )
    )


def worst_review_states(orders: DataFrame, limit: int = TOP_STATES) -> DataFrame:
    """Return the states with the lowest mean review score, weighting orders equally."""
    states = (
        _drop_null_states(orders)
        .groupBy(STATE)
        .agg(
            F.count("*").alias("orders"),
            F.count("review_score").alias("reviewed"),
            F.avg("review_score").alias("avg_review"),
        )
    )
    ranked = rank_top_n(
        states, limit, "state_rank", F.asc_nulls_last("avg_review"), STATE
    )
    return ranked.select(STATE, "state_rank", *states.columns[1:])


def slow_orders_by_state(slow_items: DataFrame) -> DataFrame:
    """Aggregate slow items per state into distinct orders, mean transit time and mean distance."""
    return (
        _drop_null_states(slow_items)
        .groupBy(STATE)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            mean_days("transit").alias("avg_transit"),
            F.avg(DISTANCE).alias("avg_distance"),
        )
    )


def hub_candidates(states: DataFrame, limit: int = TOP_STATES) -> DataFrame:
    """Return the states with the most slow orders from `slow_orders_by_state`."""
    ranked = rank_top_n(
        _drop_null_states(states), limit, "state_rank", F.desc("orders"), STATE
    )
    return ranked.select(STATE, "state_rank", *states.columns[1:])


def hub_map(states: DataFrame, state_coords: DataFrame) -> DataFrame:
    """Join state coordinates to the output of `slow_orders_by_state` or `hub_candidates`."""
    return states.join(state_coords.withColumnRenamed("state", STATE), STATE, "left")


def _slow_bin_count() -> Column:
    """Return an aggregate for the bin count covering slow-item distances; null if none exist."""
    return F.ceil(
        F.max(F.when(F.col("is_slow") == 1, F.col(DISTANCE))) / STATE_HISTOGRAM_BIN_KM
    )


def distance_histogram_by_state(geocoded_items: DataFrame) -> DataFrame:
    """Build a distance histogram per state on the slow-item bins, excluding longer distances."""
    distance = F.col(DISTANCE)
    # The last bin edge is only known after the scan. Grouping by each value's lower and upper
    # edge is enough to determine later whether it falls below, on or above the last one.
    bin_stats = materialize(
        geocoded_items.groupBy(
            STATE,
            F.floor(distance / STATE_HISTOGRAM_BIN_KM).alias("edge_below"),
            F.ceil(distance / STATE_HISTOGRAM_BIN_KM).alias("edge_above"),
        ).agg(
            F.count(distance).alias("n"),
            F.sum(distance).alias("km"),
            _slow_bin_count().alias("slow_bars"),
        )
    )
    num_bins = bin_stats.agg(F.max("slow_bars")).first()[0] or 0
    means = (
        _drop_null_states(bin_stats)
        .groupBy(STATE)
        .agg(F.try_divide(F.sum("km"), F.sum("n")).alias("avg_distance"))
    )
    counts = (
        bin_stats.filter(F.col("edge_above") <= num_bins)
        .groupBy(STATE, F.least("edge_below", F.lit(num_bins - 1)).alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        _rank_by_distance_desc(means, "state_rank")
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins))))
        .filter(F.col("bin") < num_bins)
        .join(counts, [STATE, "bin"], "left")
        .fillna(0, ["n"])
        .select(STATE, *bin_edges(F.lit(STATE_HISTOGRAM_BIN_KM)), "state_rank", "n")
    )


def distance_density_by_state(geocoded_items: DataFrame) -> DataFrame:
    """Estimate each state's kernel density, scaled to its histogram; empty if there are no bins."""
    geocoded_items = materialize(geocoded_items.select(STATE, "is_slow", DISTANCE))
    num_bins = F.lit(geocoded_items.agg(_slow_bin_count()).first()[0] or None).cast(
        "bigint"
    )
    in_range = F.col(DISTANCE) <= num_bins * STATE_HISTOGRAM_BIN_KM
    counts = (
        geocoded_items.groupBy(STATE)
        .agg(F.sum(in_range.cast("int")).alias("shown"))
        .dropna()
    )
    densities = kernel_density(geocoded_items, DISTANCE, [STATE], margin=0)
    scaled = zero_below(
        F.col("density") * F.col("shown") * STATE_HISTOGRAM_BIN_KM, SCALED_DENSITY_FLOOR
    )
    return densities.join(counts, STATE).select(
        STATE, "i", "x", scaled.alias("scaled_density")
    )


def approximate_state_quantiles(geocoded_items: DataFrame) -> DataFrame:
    """Approximate the quartiles and p95 of transit time and distance per state in one pass."""
    measures = ["transit", F.col(DISTANCE).alias("distance")]
    quantiles = F.percentile_approx(
        "value", list(APPROX_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        geocoded_items.unpivot([STATE], measures, "measure", "value")
        .dropna()
        .groupBy(STATE, "measure")
        .agg(
            F.count("*").alias("n"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(APPROX_QUANTILES)
            ],
        )
    )
