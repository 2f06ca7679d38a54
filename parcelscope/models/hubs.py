"""Regional hub placement to minimize the shipping distance of slow deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import struct_array_literal
from parcelscope.functions.geo import great_circle_km
from parcelscope.operators.frames import create_literal_frame
from parcelscope.operators.staging import materialize
from parcelscope.plans.regions import STATE, TOP_STATES, hub_candidates, hub_map

RELOCATION_STEPS = 20

SITE_FIELDS = "state string, lat double, lng double"
SELECTED_SITE_FIELDS = (
    f"round_no int, {SITE_FIELDS}, km_saved double, items_helped bigint, km_left double"
)


class Site(NamedTuple):
    """A candidate hub location, identified by the state it represents."""

    state: str
    lat: float
    lng: float


def select_hub_sites(
    slow_items: DataFrame, state_points: DataFrame, max_hubs: int = TOP_STATES
) -> DataFrame:
    """Greedily select the `state_points` that most reduce the total distance of slow items.

    Each item ships from its seller or the nearest selected hub, whichever is closer. Items are
    grouped by destination and distance, and each round scores all states in one aggregation.
    """
    sites = _collect_sites(state_points)
    routes = (
        slow_items.dropna(subset=["distance_km"])
        .withColumnsRenamed(
            {"customer_zip_code_lat": "lat", "customer_zip_code_lng": "lng"}
        )
        .groupBy("lat", "lng", "distance_km")
        .agg(F.count("*").alias("items"))
    )
    demand = materialize(
        routes.select("items", "distance_km", _distances_to(sites).alias("site_km"))
    )
    selected_sites: list[int] = []
    result_rows = []
    while len(selected_sites) < max_hubs:
        best = (
            _compute_marginal_gains(demand, selected_sites)
            .orderBy(F.desc("km_saved"), "site")
            .first()
        )
        if best is None:
            break
        selected_sites.append(best.site)
        result_rows.append(
            {
                "round_no": len(selected_sites),
                **sites[best.site]._asdict(),
                **best.asDict(),
            }
        )
    return create_literal_frame(
        slow_items.sparkSession, result_rows, SELECTED_SITE_FIELDS
    )


def _compute_marginal_gains(
    demand: DataFrame, selected_sites: Sequence[int]
) -> DataFrame:
    """Compute the extra distance each site saves over `selected_sites`, omitting zero gains."""
    cost = F.array_min(
        F.array("distance_km", *[F.col("site_km")[site] for site in selected_sites])
    )
    items = F.col("items")
    is_closer = F.col("km") < F.col("cost")
    return (
        demand.withColumn("cost", cost)
        .select("items", "cost", F.posexplode("site_km").alias("site", "km"))
        .groupBy("site")
        .agg(
            F.sum(F.when(is_closer, items * (F.col("cost") - F.col("km")))).alias(
                "km_saved"
            ),
            F.sum(F.when(is_closer, items)).alias("items_helped"),
            F.sum(items * F.least("cost", "km")).alias("km_left"),
        )
        .filter(F.col("items_helped") > 0)
    )


def relocate_hubs(
    slow_orders: DataFrame,
    zip_lookup: DataFrame,
    state_points: DataFrame,
    max_steps: int = RELOCATION_STEPS,
) -> DataFrame:
    """Move candidate hubs from their `state_points` to the centroids of the orders they serve.

    This is k-means with great-circle assignment, which MLlib's `KMeans` does not support. Orders
    are pre-aggregated by zip prefix, so the cost per iteration is independent of the order count.
    """
    zip_counts = materialize(
        slow_orders.groupBy(
            STATE, F.col("customer_zip_code_prefix").alias("zip")
        ).count()
    )
    order_count = F.sum("count").alias("orders")
    initial_hubs = hub_map(
        hub_candidates(zip_counts.groupBy(STATE).agg(order_count)), state_points
    )
    hubs = _collect_sites(initial_hubs.withColumnRenamed(STATE, "state"))
    demand = materialize(
        zip_counts.join(zip_lookup, "zip")
        .groupBy("lat", "lng")
        .agg(order_count)
        .dropna()
    )
    for _ in range(max_steps):
        centroids = (
            _summarize_clusters(demand, hubs).select("hub", "lat", "lng").collect()
        )
        updated_hubs = list(hubs)
        for index, lat, lng in centroids:
            updated_hubs[index] = Site(hubs[index].state, lat, lng)
        if updated_hubs == hubs:
            break
        hubs = updated_hubs
    hub_rows = [{"hub": index, **hub._asdict()} for index, hub in enumerate(hubs)]
    return (
        create_literal_frame(
            slow_orders.sparkSession, hub_rows, f"hub int, {SITE_FIELDS}"
        )
        .join(_summarize_clusters(demand, hubs).drop("lat", "lng"), "hub", "left")
        .fillna(0, ["orders"])
        .select(F.col("state").alias("start_state"), "lat", "lng", "orders", "avg_km")
    )


def _summarize_clusters(demand: DataFrame, hubs: Sequence[Site]) -> DataFrame:
    """Assign orders to the nearest hub and return centroid, order count and mean distance per hub."""

    def weighted_mean(column: str) -> Column:
        return F.sum(F.col(column) * F.col("orders")) / F.sum("orders")

    return (
        demand.withColumn("hub_km", _distances_to(hubs))
        .withColumn("km", F.array_min("hub_km"))
        .groupBy((F.array_position("hub_km", F.col("km")) - 1).cast("int").alias("hub"))
        .agg(
            weighted_mean("lat").alias("lat"),
            weighted_mean("lng").alias("lng"),
            F.sum("orders").alias("orders"),
            F.round(weighted_mean("km"), 3).alias("avg_km"),
        )
        .dropna(subset=["avg_km"])
    )


def _collect_sites(state_points: DataFrame) -> list[Site]:
    """Collect the states that have coordinates, sorted so that ties break alphabetically."""
    return sorted(
        Site(*row) for row in state_points.select(*Site._fields).dropna().collect()
    )


def _distances_to(sites: Sequence[Site]) -> Column:
    """Return an array of great-circle distances in km from a row's `lat` and `lng` to each site."""
    return F.transform(
        struct_array_literal((site._asdict() for site in sites), SITE_FIELDS),
        lambda site: great_circle_km(site["lat"], site["lng"], "lat", "lng"),
    )
