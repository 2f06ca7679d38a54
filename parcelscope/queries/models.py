"""Models of hub placement, transit time, low review scores and delivery risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.jobs import risk
from parcelscope.models import hubs, low_reviews, mixture, transit_line
from parcelscope.plans import geography, items
from parcelscope.plans.fact import order_outcomes
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def hub_site_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select up to ten hub states to minimize the remaining distance of slow items."""
    market = Marketplace.read(spark, folder)
    state_centroids = geography.state_points(market.geolocation)
    return hubs.select_hub_sites(items.geocoded_slow_items(market), state_centroids)


def hub_site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Move the ten candidate hubs to the cluster centres of their assigned slow orders."""
    market = Marketplace.read(spark, folder)
    slow_orders = items.clean_orders(market).filter(F.col("is_slow") == 1)
    zip_lookup = geography.build_zip_lookup(market.geolocation)
    return hubs.relocate_hubs(
        slow_orders, zip_lookup, geography.state_points(market.geolocation)
    )


def slow_distance_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixture model with mid- and long-distance components to slow item distances."""
    return mixture.fit_distance_mixture(
        items.geocoded_slow_items(Marketplace.read(spark, folder))
    )


def transit_distance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress transit time on distance and report the prediction error per distance tier."""
    return transit_line.transit_distance_model(
        items.located_items(Marketplace.read(spark, folder))
    )


def low_review_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate one-star review odds ratios for transit time, preparation time and lateness."""
    return low_reviews.one_star_odds_ratios(
        order_outcomes(Marketplace.read(spark, folder))
    )


def prolonged_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2017 orders and predict each 2018 order's probability of taking 30 days or more."""
    return risk.train_risk_model(spark, folder, new_temp_path(spark, "risk"))
