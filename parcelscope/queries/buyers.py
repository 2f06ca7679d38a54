"""Buyer RFM scoring, segmentation and retention queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import reports
from parcelscope.plans import retention, rfm
from parcelscope.plans.fact import active_customers, order_outcomes
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def dim_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer by recency, frequency and first order value."""
    return rfm.dim_customer_rfm(order_outcomes(Marketplace.read(spark, folder)))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM scores from approximate decile boundaries; equal values get the same score."""
    return rfm.approximate_scores(order_outcomes(Marketplace.read(spark, folder)))


def rfm_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, review score and delivery time of each RFM segment."""
    return rfm.segment_profile(dim_customer_rfm(spark, folder))


def repeat_rate_by_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the repeat buyer rate over all orders and over delivered orders only."""
    return rfm.repeat_rate_by_basis(order_outcomes(Marketplace.read(spark, folder)))


def multi_state_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find buyers with orders in multiple states; the state mart counts them once per state."""
    return rfm.multi_state_customers(active_customers(Marketplace.read(spark, folder)))


def approx_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer and seller counts per state and month from stored sketches."""
    return reports.state_sketches(spark, folder, new_temp_path(spark, "sketches"))


def repurchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count repeat buyers over time by their first order's review score, lateness and month."""
    return retention.repurchase_cohorts(order_outcomes(Marketplace.read(spark, folder)))
