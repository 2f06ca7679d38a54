"""Queries that ingest the CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import ingest
from parcelscope.session import new_temp_path


def load_csv_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine exports into typed tables and return loaded and rejected counts per column."""
    return ingest.load_csv_sources(spark, folder, new_temp_path(spark, "sources"))


def load_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders export; timestamps that fail to parse are set to null and counted."""
    return ingest.load_orders_leniently(spark, folder, new_temp_path(spark, "orders"))


def load_reviews_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the reviews export, preserving comment text and quarantining malformed records."""
    return ingest.load_reviews(spark, folder, new_temp_path(spark, "reviews"))


def csv_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts from the CSV exports alone and summarize the fact table by month."""
    return ingest.csv_to_marts(spark, folder, new_temp_path(spark, "marts"))
