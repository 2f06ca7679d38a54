"""Queries on the relationship between shipping distance and delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import reports
from parcelscope.plans import distance
from parcelscope.plans.items import located_items
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def distance_diagnosis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full distance report and return one row for all items and one for slow items."""
    return reports.distance_report(spark, folder, new_temp_path(spark, "distance"))


def item_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the great-circle distance from seller to customer for each clean item."""
    return distance.item_distance(located_items(Marketplace.read(spark, folder)))


def distance_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box plot statistics of distance for all items and slow items."""
    return distance.distance_box_stats(located_items(Marketplace.read(spark, folder)))


def median_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median distance in whole km for all items and slow items."""
    return distance.median_distance(distance_box_stats(spark, folder))


def distance_bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items per 100 km bin and flag the modal bin, for all items and slow items."""
    return distance.distance_bin_counts(located_items(Marketplace.read(spark, folder)))


def modal_distance_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 km bin with the highest count for all items and slow items."""
    return distance.modal_distance_bin(distance_bin_counts(spark, folder))


def distance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of all items shipped >= 100 km and of slow items shipped >= 300 km."""
    return distance.distance_share(located_items(Marketplace.read(spark, folder)))


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build distance histograms with 100 km bins for all items and 300 km bins for slow items."""
    return distance.distance_histogram(located_items(Marketplace.read(spark, folder)))


def distance_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the density curve to overlay on each distance histogram."""
    return distance.distance_density(located_items(Marketplace.read(spark, folder)))


def transit_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean transit time per 250 km distance bin."""
    return distance.transit_by_distance(located_items(Marketplace.read(spark, folder)))


def pearson_distance_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between distance and transit time."""
    return distance.pearson_distance_transit(
        located_items(Marketplace.read(spark, folder))
    )


def spearman_distance_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Spearman rank correlation between distance and transit time."""
    return distance.spearman_distance_transit(
        located_items(Marketplace.read(spark, folder))
    )


def distance_band_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Compare slow items' transit time with the baseline in the mid and long distance bands."""
    return distance.distance_band_anomaly(
        located_items(Marketplace.read(spark, folder))
    )
