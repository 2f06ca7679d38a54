"""Building, storing and checking the star schema: two staging tables, the fact and five marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.frames import merge_single_row_frames, union_by_name
from parcelscope.operators.staging import broadcast_if_small, materialize
from parcelscope.plans import marts, quality, rfm
from parcelscope.plans.fact import (
    build_fact_from_staging,
    order_items_geo,
    order_outcomes,
)
from parcelscope.plans.geography import geo_zip
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.folder import PREVIEW_ROWS, TableFolder
from parcelscope.sources.marketplace import Marketplace

log = logging.getLogger(__name__)

# Each stored table's key, and the column whose count and total show whether two builds agree.
MART_TABLES = {
    "geo_zip": (["zip"], "lat"),
    "order_items_geo": (["order_id", "order_item_id"], "distance_km"),
    "fact_order": (["order_id"], "order_value"),
    "dim_customer_rfm": (["customer_unique_id"], "monetary"),
    "agg_review_score": (["review_score"], "total_revenue"),
    "agg_monthly": (["order_ym"], "canceled_revenue"),
    "agg_state": (["state"], "customer_cnt"),
    "dim_seller": (["seller_id"], "lng"),
}

# The columns of the fact that the checks read.
CHECKED_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "order_purchase_ts",
    "transit_day",
    "order_value",
)


def build_marts(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Build, store and check the eight tables, and return their control totals."""
    market = Marketplace.read(spark, source)
    return compute_control_totals(
        write_marts(market, TableFolder(spark, target), period)
    )


def write_marts(
    market: Marketplace, folder: TableFolder, period: Period
) -> dict[str, DataFrame]:
    """Write the eight tables, each from the stored ones before it, and then the checks."""
    stored_zips = folder.write("geo_zip", geo_zip(market.geolocation))
    zips = broadcast_if_small(stored_zips)
    items_geo = folder.write("order_items_geo", order_items_geo(market, zips))
    fact = folder.write(
        "fact_order",
        build_fact_from_staging(market, items_geo, period),
        partition_by=["order_ym"],
    )
    built = folder.build_all(
        {
            "dim_customer_rfm": lambda: rfm.dim_customer_rfm(fact, period.last_day),
            "agg_review_score": lambda: marts.agg_review_score(fact),
            "agg_monthly": lambda: marts.agg_monthly(fact),
            "agg_state": lambda: marts.agg_state(fact, items_geo),
            "dim_seller": lambda: marts.dim_seller(market.sellers, zips),
        }
    )
    reconciliation = quality.check_reconciliation(built["agg_state"], fact)
    check_marts(market, fact, reconciliation, built["dim_customer_rfm"], folder)
    return {
        "geo_zip": stored_zips,
        "order_items_geo": items_geo,
        "fact_order": fact,
        **built,
    }


def check_before_build(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Run the six checks on what a build would produce, without storing the marts."""
    market = Marketplace.read(spark, source)
    fact = materialize(order_outcomes(market, period).select(*CHECKED_COLUMNS))
    reconciliation = quality.check_reconciliation_before_build(fact, market)
    buyers = rfm.purchase_counts(fact)
    return check_marts(market, fact, reconciliation, buyers, TableFolder(spark, target))


def check_marts(
    market: Marketplace,
    fact: DataFrame,
    reconciliation: DataFrame,
    buyers: DataFrame,
    folder: TableFolder,
) -> DataFrame:
    """Run the six checks, store them under `checks`, and return their figures as one row.

    Findings are logged as warnings and do not stop the run: the marts are still usable.
    """
    multi_item = quality.multi_item_orders(market.items)
    figures = merge_single_row_frames(
        quality.primary_key_check(fact),
        multi_item.agg(F.count("*").alias("multi_item_orders")),
        quality.check_orphan_orders(market.orders, market.customers),
        reconciliation,
        quality.outlier_check(fact),
        quality.repeat_rate_check(buyers),
    )
    stored = folder.subfolder("checks").build_all(
        {
            "figures": lambda: figures,
            "largest_orders": lambda: quality.largest_orders(multi_item),
        }
    )
    found = stored["figures"].first()
    log.info("mart checks: %s", found.asDict())
    if found.rows_cnt != found.pk_cnt:
        log.warning("the fact has %d rows for %d orders", found.rows_cnt, found.pk_cnt)
    if found.orphan_orders:
        log.warning(
            "%d orders have no customer and are in no mart", found.orphan_orders
        )
    return stored["figures"]


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: its rows, and the count and sum of its control column."""
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count(control).alias("control_count"),
            F.sum(control).cast("double").alias("control_total"),
        )
        for name, (_, control) in MART_TABLES.items()
    )


def preview_mart(
    spark: SparkSession, target: str, name: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """The first rows, by key, of one of the stored tables."""
    key, _ = MART_TABLES[name]
    return TableFolder(spark, target).preview(name, key, rows)
