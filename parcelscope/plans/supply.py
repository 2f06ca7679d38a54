"""Regional supply and demand, and avoidable shipping distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numbers import percentage
from parcelscope.operators.nearest import with_nearest_km
from parcelscope.operators.staging import materialize
from parcelscope.plans.geography import CUSTOMER_POINT, ROLES, SELLER_POINT
from parcelscope.plans.items import CATEGORY
from parcelscope.rules import LONG_BAND_FROM_KM, MID_BAND_KM


def state_supply_demand(clean_items: DataFrame) -> DataFrame:
    """Rank states by descending item count per role, with their shares of all and slow items."""
    state_cols = [F.col(f"{role}_state").alias(role) for role in ROLES]
    state_counts = (
        clean_items.unpivot(["is_slow"], state_cols, "role", "state")
        .dropna(subset=["state"])
        .groupBy("role", "state")
        .agg(F.count("*").alias("item_cnt"), F.sum("is_slow").alias("slow_items"))
    )
    role_window = Window.partitionBy("role")
    rank_window = role_window.orderBy(F.desc("item_cnt"), "state")
    total_items = F.sum("item_cnt").over(role_window)
    return state_counts.select(
        "role",
        "state",
        F.row_number().over(rank_window).alias("state_rank"),
        "item_cnt",
        percentage("item_cnt", total_items).alias("share_pct"),
        percentage(F.sum("item_cnt").over(rank_window), total_items).alias(
            "cumulative_pct"
        ),
        "slow_items",
        percentage("slow_items", F.sum("slow_items").over(role_window)).alias(
            "slow_share_pct"
        ),
    ).withColumn("shift_pts", F.col("slow_share_pct") - F.col("share_pct"))


def supply_gaps(geocoded_items: DataFrame) -> DataFrame:
    """Compare shipping distance with nearest-seller distance per customer state and category.

    An item is `uncovered` if no seller of its category is in the near tier. A long-distance
    shipment is `structural` if even the nearest seller is in the long tier.
    """
    distance_km = F.col("distance_km")
    nearest_km = F.col("nearest_km")
    destination_keys = ("customer_state", "category", "customer_zip_code_prefix")
    shipments = materialize(
        geocoded_items.filter(distance_km.isNotNull())
        .withColumnRenamed(CATEGORY, "category")
        .select(*destination_keys, *CUSTOMER_POINT, *SELLER_POINT, distance_km)
    )
    origins = (
        shipments.select("category", *SELLER_POINT)
        .toDF("category", "lat", "lng")
        .distinct()
    )
    # Each zip prefix has one centroid. Grouping by prefix leaves the destinations partitioned for
    # the nearest-neighbour search; using the floating-point coordinates as keys adds a shuffle.
    destinations = (
        shipments.dropna(subset=["customer_state"])
        .groupBy(*destination_keys)
        .agg(
            F.first(CUSTOMER_POINT[0]).alias("lat"),
            F.first(CUSTOMER_POINT[1]).alias("lng"),
            F.count("*").alias("items"),
            F.sum(distance_km).alias("total_km"),
            F.count_if(distance_km >= LONG_BAND_FROM_KM).alias("long_items"),
        )
    )

    def item_weighted_sum(measure: Column) -> Column:
        return F.sum(F.col("items") * measure)

    return (
        with_nearest_km(
            destinations,
            origins,
            ["category"],
            carried=["items", "total_km", "long_items"],
        )
        .groupBy("customer_state", "category")
        .agg(
            F.sum("items").alias("item_cnt"),
            (F.sum("total_km") / F.sum("items")).alias("avg_distance"),
            (item_weighted_sum(nearest_km) / F.sum("items")).alias("avg_nearest"),
            item_weighted_sum((nearest_km >= MID_BAND_KM[0]).cast("int")).alias(
                "uncovered_items"
            ),
            F.sum("long_items").alias("long_items"),
            item_weighted_sum((nearest_km >= LONG_BAND_FROM_KM).cast("int")).alias(
                "structural_items"
            ),
        )
    )
