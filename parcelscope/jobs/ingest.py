"""Ingest raw CSV exports into typed tables and build the marts. No records are dropped silently.

The source folder contains either CSV files with headers or the same records already landed as a
`csv_records` table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions.columns import any_null
from parcelscope.functions.numbers import money_sum
from parcelscope.jobs.marts import write_marts
from parcelscope.operators.frames import union_by_name
from parcelscope.operators.keys import enforce_key
from parcelscope.plans.source_checks import profile_source_columns
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.session import map_concurrently
from parcelscope.sources.conversion import split_valid_and_rejected
from parcelscope.sources.csv_fields import read_exports
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import SOURCES

REJECTED_RECORDS = "rejected_records"
BAD_KEY_ROWS = "bad_key_rows"

# Primary keys that the marts rely on. The exports do not guarantee they are unique or non-null.
MART_KEYS = {
    "market_orders": ["order_id"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "order_items": ["order_id", "order_item_id"],
}


def load_csv_sources(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of CSV exports into nine typed tables and return a load report."""
    folder = TableFolder(spark, target)
    write_sources(read_exports(spark, source), folder)
    return build_load_report(folder)


def csv_to_marts(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Build and validate the marts from CSV exports and return a monthly fact table summary.

    Typed tables, rejected records and primary key violations are written under `sources`.
    """
    folder = TableFolder(spark, target)
    sources_folder = folder.subfolder("sources")
    write_sources(read_exports(spark, source), sources_folder)
    market = enforce_primary_keys(
        Marketplace.read(spark, sources_folder.root), sources_folder
    )
    return summarize_by_month(write_marts(market, folder, period)["fact_order"])


def load_orders_leniently(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the order export, counting each order's invalid timestamps instead of rejecting it."""
    orders = _load_single_source(spark, source, target, "market_orders", lenient=True)
    return orders.withColumnRenamed("unreadable_values", "bad_times")


def load_reviews(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the review export, preserving free text even in multiline records."""
    reviews = _load_single_source(spark, source, target, "order_reviews", lenient=False)
    return reviews.drop("unreadable_values")


def _load_single_source(
    spark: SparkSession, source: str, target: str, name: str, lenient: bool
) -> DataFrame:
    valid, rejected = split_valid_and_rejected(
        read_exports(spark, source, [name])[name], name, lenient
    )
    builders = {name: lambda: valid, REJECTED_RECORDS: lambda: rejected}
    return TableFolder(spark, target).build_all(builders)[name]


def write_sources(fields: Mapping[str, DataFrame], folder: TableFolder) -> None:
    """Write each source's valid records to a typed table and quarantine the rest."""

    def write_source(name: str) -> DataFrame:
        valid, rejected = split_valid_and_rejected(fields[name], name)
        folder.write(name, valid.select(*SOURCES[name]))
        return rejected

    rejected_by_source = map_concurrently(folder.spark, write_source, fields)
    folder.write(REJECTED_RECORDS, union_by_name(rejected_by_source.values()))


def build_load_report(folder: TableFolder) -> DataFrame:
    """Return loaded, rejected, non-null and distinct counts per source table and column."""
    profile = profile_source_columns(Marketplace(folder.read))
    rejected_counts = folder.read(REJECTED_RECORDS).groupBy("source_name").count()
    return profile.join(rejected_counts, "source_name", "left").select(
        "source_name",
        "column_name",
        F.col("n_rows").alias("loaded"),
        F.coalesce("count", F.lit(0)).alias("rejected"),
        "non_null",
        "distinct_values",
    )


def enforce_primary_keys(market: Marketplace, folder: TableFolder) -> Marketplace:
    """Deduplicate identical rows, then quarantine rows with a null or duplicate key."""
    splits = map_concurrently(
        folder.spark,
        lambda name: enforce_key(market.table(name), MART_KEYS[name]),
        MART_KEYS,
    )
    quarantined = union_by_name(
        invalid.select(
            F.lit(name).alias("source_name"),
            F.when(any_null(*MART_KEYS[name]), "null key")
            .otherwise("repeated key")
            .alias("reason"),
            F.to_json(F.struct("*")).alias("record"),
        )
        for name, (_, invalid) in splits.items()
    )
    folder.write(BAD_KEY_ROWS, quarantined)
    return market.replacing(**{name: valid for name, (valid, _) in splits.items()})


def summarize_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate order, customer, delivery, revenue and review metrics by purchase month."""
    return fact.groupBy("order_ym").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_unique_id").alias("people"),
        F.sum("is_canceled").alias("canceled_orders"),
        F.sum("is_late").alias("late_orders"),
        money_sum("order_value").alias("total_value"),
        F.avg("review_score").alias("avg_review"),
        F.avg("distance_km").alias("avg_distance"),
    )
