"""Exact ranking without a window that moves an entire group into one task.

Rows are range-partitioned into consecutive slices. A cumulative sum of the slice sizes gives each
slice's offset, and a row's global position is that offset plus its position within the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, flag, record
from parcelscope.operators.staging import materialize

SLICE = "_slice"


def with_tile(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], num_tiles: int
) -> DataFrame:
    """Add a column equivalent to a global `ntile(num_tiles)`. `order_by` must have no ties."""
    # Spark resamples the range boundaries on every evaluation, so materialize to keep them stable.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {SLICE: F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("_rows").over(Window.orderBy(SLICE)) - F.col("_rows")
    offsets_df = (
        partitioned_df.groupBy(SLICE)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            SLICE,
            (rows_before - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(Window.partitionBy()).alias("_total"),
        )
    )
    tile = _tile_at(F.col("_serial") + F.col("_shift"), F.col("_total"), num_tiles)
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    return partitioned_df.join(F.broadcast(offsets_df), SLICE).select(
        *df.columns, tile.alias(output_col)
    )


def tile_of(df: DataFrame, keys: Sequence[ColumnOrName], num_tiles: int) -> Column:
    """Return the `with_tile` result as a Column for a materialized DataFrame, by ascending `keys`.

    Only the keys are sorted, and each tile's lower bound is collected to the driver.
    """
    key_names = [f"key_{i}" for i in range(len(keys))]
    keys_df = df.select(*keys).toDF(*key_names)
    bounds_df = (
        with_tile(keys_df, "tile", key_names, num_tiles)
        .groupBy("tile")
        .agg(F.min(F.struct(*key_names)))
    )
    lower_bounds = [
        F.struct(*map(F.lit, min_key)).cast(keys_df.schema)
        for _, min_key in bounds_df.collect()
    ]
    row_key = record(**dict(zip(key_names, keys, strict=True)))
    return sum((flag(row_key >= bound) for bound in lower_bounds), F.lit(0))


def _tile_at(position: Column, total_rows: Column, num_tiles: int) -> Column:
    """Map a zero-based position to a one-based tile. Remainder rows go to the first tiles."""
    tile_size = F.call_function("div", total_rows, F.lit(num_tiles))
    remainder = total_rows % num_tiles
    large_tile_index = F.call_function("div", position, tile_size + 1)
    small_tile_index = F.call_function(
        "div", position - remainder, F.greatest(tile_size, F.lit(1))
    )
    return (
        F.when(large_tile_index < remainder, large_tile_index).otherwise(
            small_tile_index
        )
        + 1
    ).cast("int")


def rank_summary(
    summary_df: DataFrame, output_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Add a one-based row number to a summary with a low-cardinality key, such as state."""
    return summary_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )


def rank_top_n(
    df: DataFrame, n: int, output_col: str, *order_by: ColumnOrName
) -> DataFrame:
    """Return the top `n` rows by `order_by`, ranked from 1. Each task emits only its local top `n`."""
    return rank_summary(df.orderBy(*order_by).limit(n), output_col, *order_by)
