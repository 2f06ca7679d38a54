"""Data quality checks for the source tables, marts and delivery study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.jobs import marts as mart_jobs
from parcelscope.jobs import reports
from parcelscope.plans import fact, quality, rfm, source_checks, zip_audit
from parcelscope.session import new_temp_path
from parcelscope.sources.marketplace import Marketplace


def check_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the uniqueness of each source table's candidate keys."""
    return source_checks.profile_source_keys(Marketplace.read(spark, folder))


def check_order_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the number of item, review and payment rows per order."""
    return source_checks.order_cardinality(Marketplace.read(spark, folder))


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each foreign key between source tables."""
    return source_checks.count_orphans(Marketplace.read(spark, folder))


def check_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and out-of-order delivery milestones per order status."""
    return source_checks.check_milestone_order(Marketplace.read(spark, folder).orders)


def check_window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly completeness of orders, deliveries and reviews."""
    marketplace = Marketplace.read(spark, folder)
    return source_checks.window_coverage(marketplace.orders, marketplace.reviews)


def mart_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six mart quality checks as one row, without writing the marts."""
    return mart_jobs.check_before_build(spark, folder, new_temp_path(spark, "checks"))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fact table's row count with its distinct order ID count."""
    return quality.primary_key_check(
        fact.order_outcomes(Marketplace.read(spark, folder))
    )


def check_multi_item_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report multi-item orders, which would fan out in a join without pre-aggregation."""
    return quality.multi_item_orders(Marketplace.read(spark, folder).items)


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the state mart's customer total with the fact table's distinct customer count."""
    marketplace = Marketplace.read(spark, folder)
    return quality.check_reconciliation_before_build(
        fact.active_customers(marketplace), marketplace
    )


def check_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Check the fact table for invalid transit times and missing purchase timestamps."""
    return quality.outlier_check(fact.order_outcomes(Marketplace.read(spark, folder)))


def check_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of buyers with more than one delivered order."""
    buyers = rfm.purchase_counts(fact.order_outcomes(Marketplace.read(spark, folder)))
    return quality.repeat_rate_check(buyers)


def cleaning_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Report the items and value excluded from the delivery study, by first failed rule."""
    return reports.attrition_report(spark, folder, new_temp_path(spark, "attrition"))


def reconcile_fact_with_order_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly discrepancies between the dashboards and the delivery study by cause."""
    return quality.reconcile_fact_with_study(Marketplace.read(spark, folder))


def check_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each zip coordinate's shift due to outliers and its distance from its state."""
    return zip_audit.audit_zips(Marketplace.read(spark, folder))
