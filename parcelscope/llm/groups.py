"""Skew-safe helpers for processing large groups without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.tasks import values
from parcelscope.operators.staging import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
)

TILE_KEYS = ["first_block", "second_block"]


def row_key() -> Column:
    """Build a non-null key that identifies (doc_id, text) rows even with duplicate or null ids."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `row_key`, preserving all columns of `docs`."""
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    excluded_keys = broadcast_if_small(excluded.select("row_key"))
    return keyed.join(excluded_keys, "row_key", "left_anti").select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_minimum(
    df: DataFrame, group_key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum `value_col` as `output_col`, salting the key to avoid skew."""
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(value_col), F.lit(get_shuffle_partitions(df)))
    )
    salted = salted.repartition(group_key, "_salt")
    minima = (
        salted.groupBy(group_key, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(group_key)))
    )
    return salted.join(minima, [group_key, "_salt"]).drop("_salt")


def compact_key(text: Column) -> Column:
    """Return the text if short, otherwise its SHA-256 digest, to keep derived rows small."""
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))


def skew_safe_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner-join `df`, which may have hot keys, to a `lookup` of any size with one row per key.

    If `lookup` is too large to broadcast, `df` is salted by row hash and each lookup row is
    replicated to the salts that occur for its key. In that case `df` is read twice.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_key)
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df)))
    salted = df.withColumn("_salt", salt)
    replicated = materialize(
        salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted.join(replicated, [join_key, "_salt"]).drop("_salt")


def assign_tiles(df: DataFrame, id_cols: Sequence[str], block_rows: int) -> DataFrame:
    """Replicate a group's rows into small tiles so each candidate pair is compared exactly once.

    `active` rows are compared with every other row in their group; passive rows need not be
    compared with each other. Each row must carry its group's `active_rows` and `passive_rows`
    counts. Both kinds are hashed into blocks of about `block_rows` rows. A tile holds an active
    block and one other block, so a small group is a single tile. Use `get_tile_pairs` to get a
    tile's pairs.
    """
    active_blocks = F.ceil(F.col("active_rows") / block_rows)
    passive_blocks = F.greatest(F.ceil(F.col("passive_rows") / block_rows), F.lit(1))
    is_active = F.col("active")
    block = F.col("_block")
    other_block = F.col("_other")
    num_blocks = F.when(is_active, active_blocks).otherwise(passive_blocks)
    num_tiles = F.when(is_active, active_blocks + passive_blocks - 1).otherwise(
        active_blocks
    )
    # The first passive block reuses the diagonal tiles, which pair an active block with itself.
    passive_second_block = F.when(block == 0, other_block).otherwise(
        active_blocks + block - 1
    )
    return (
        df.filter(F.col("active_rows") > 0)
        .withColumn("_block", F.pmod(F.xxhash64(*id_cols), num_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "first_block": F.when(is_active, F.least(block, other_block)).otherwise(
                    other_block
                ),
                "second_block": F.when(
                    is_active, F.greatest(block, other_block)
                ).otherwise(passive_second_block),
                "leads": is_active & (block <= other_block),
            }
        )
        .drop("active", "active_rows", "passive_rows", "_block", "_other")
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a boolean matrix of the pairs to compare."""
    is_left = values(tile, "leads")
    is_diagonal = tile["first_block"][0] == tile["second_block"][0]
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left | is_diagonal)
    return left, right, ~is_left[right] | (left[:, None] < right)
