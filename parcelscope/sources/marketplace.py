"""A single handle to the nine marketplace source tables, used as input to the plans."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.staging import fits_broadcast, materialize
from parcelscope.session import enable_skew_handling
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.schemas import ORDER_CHILDREN

# Maximum number of keys to push down to the file scan as an IN filter.
MAX_PUSHDOWN_KEYS = 1000


def _table_property(name: str, description: str) -> property:
    return property(lambda market: market.table(name), doc=description)


class Marketplace:
    """Source tables by name, each loaded lazily on first use.

    `load_table` may read from anywhere: `Marketplace(spark.table)` uses the session's catalog.
    """

    orders = _table_property("market_orders", "One row per order.")
    items = _table_property("order_items", "One row per unit sold.")
    customers = _table_property(
        "customers", "One row per delivery address; a person may have several."
    )
    sellers = _table_property("sellers", "One row per seller.")
    products = _table_property("products", "One row per product.")
    translations = _table_property(
        "category_translation", "One row per translated category."
    )
    reviews = _table_property("order_reviews", "Any number of rows per order.")
    payments = _table_property("order_payments", "Any number of rows per order.")
    geolocation = _table_property("geolocation", "Many address points per zip prefix.")

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, split_hot_keys: bool = True
    ) -> Marketplace:
        """Open the Parquet tables in `folder`.

        If `split_hot_keys` is true, apply any `session.SKEW_SETTINGS` not yet set on the session.
        """
        if split_hot_keys:
            enable_skew_handling(spark)
        return cls(TableFolder(spark, folder).read_if_needed)

    def replacing(self, **overrides: DataFrame) -> Marketplace:
        """Return a copy of the marketplace with the named tables overridden."""
        return Marketplace(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def narrowed_to(self, orders: DataFrame) -> Marketplace:
        """Return the marketplace restricted to `orders`, which should be materialized or stored.

        For a small batch, items, reviews, payments and customers are also filtered at scan time,
        so an incremental job shuffles little more than the batch. For a large batch that filter
        would itself need a shuffle, so filtering is left to downstream joins.
        """
        filtered_market = self.replacing(market_orders=orders)
        if not fits_broadcast(orders.select("order_id", "customer_id")):
            return filtered_market
        join_keys = {
            **dict.fromkeys(ORDER_CHILDREN, "order_id"),
            "customers": "customer_id",
        }

        def load_table(name: str) -> DataFrame:
            df = filtered_market.table(name)
            key = join_keys.get(name)
            return _filter_by_keys(df, orders, key) if key else df

        return Marketplace(load_table)

    def covering(self, df: DataFrame) -> Marketplace:
        """Filter to the order IDs in materialized `df`; return self if too large to broadcast."""
        order_ids = df.select("order_id")
        if not fits_broadcast(order_ids):
            return self
        return self.narrowed_to(
            materialize(_filter_by_keys(self.orders, order_ids, "order_id"))
        )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, which must be small enough to broadcast.

    An IN filter lets Parquet skip row groups if the table is sorted or Bloom-filtered by the key.
    """
    key_values = [value for (value,) in keys_df.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.filter(F.col(key).isin(key_values))
    return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
