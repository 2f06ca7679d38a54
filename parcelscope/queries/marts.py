"""Star schema queries: staging tables, the order fact table and its marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import marts as mart_jobs
from parcelscope.plans import fact, geography, marts
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and validate all eight tables; return one row of control totals per table."""
    return mart_jobs.build_marts(spark, folder, new_temp_path(spark, "marts"))


def geo_zip(spark: SparkSession, folder: str) -> DataFrame:
    """One mean coordinate per zip prefix."""
    return geography.geo_zip(Marketplace.read(spark, folder).geolocation)


def order_items_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each item with its seller state and seller-to-customer distance."""
    market = Marketplace.read(spark, folder)
    return fact.order_items_geo(market, geography.build_zip_lookup(market.geolocation))


def fact_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order in the period with durations, flags, value, distance and score."""
    return fact.fact_order(Marketplace.read(spark, folder))


def agg_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cancellations, revenue and delivery time by review score."""
    return marts.agg_review_score(fact.order_outcomes(Marketplace.read(spark, folder)))


def agg_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean review score, mean delivery time and cancelled revenue per purchase month."""
    return marts.agg_monthly(fact.order_outcomes(Marketplace.read(spark, folder)))


def agg_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers and active sellers per state."""
    market = Marketplace.read(spark, folder)
    return marts.agg_state(fact.active_customers(market), fact.active_sellers(market))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension, including each seller's zip centroid."""
    market = Marketplace.read(spark, folder)
    return marts.dim_seller(
        market.sellers, geography.build_zip_lookup(market.geolocation)
    )
