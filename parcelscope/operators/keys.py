"""Key validation and deduplication. Map-side aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import any_null, record
from parcelscope.operators.frames import union_by_name
from parcelscope.operators.staging import broadcast_if_small, materialize


@dataclass(frozen=True)
class Precedence:
    """Deduplication rule that keeps the row with the greatest or least `columns` for each key."""

    columns: tuple[str, ...]
    greatest_wins: bool

    def rank(self) -> Column:
        """Return the sort key used to compare rows. Null fields sort lowest."""
        return F.struct(*self.columns)

    def beats(self, other_rank: Column) -> Column:
        """Return whether the current row takes strict precedence over a row with `other_rank`."""
        return (
            self.rank() > other_rank if self.greatest_wins else self.rank() < other_rank
        )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Precedence
) -> DataFrame:
    """Keep the highest-precedence row for each key."""
    agg_func = F.max_by if precedence.greatest_wins else F.min_by
    payload = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(payload, precedence.rank()).alias("winner")
    )
    return deduplicated_df.select(*keys, "winner.*").select(*df.columns)


def enforce_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into deduplicated valid rows and all rows whose key has a null or conflicting records."""
    payload = F.struct(*[name for name in df.columns if name not in keys])
    per_key_df = materialize(
        df.filter(~any_null(*keys))
        .groupBy(*keys)
        .agg(F.when(F.min(payload) == F.max(payload), F.min(payload)).alias("only_row"))
    )
    valid_df = (
        per_key_df.filter(~any_null("only_row"))
        .select(*keys, "only_row.*")
        .select(*df.columns)
    )
    conflicts_df = broadcast_if_small(
        per_key_df.filter(any_null("only_row")).select(*keys)
    )
    return valid_df, union_by_name(
        [df.filter(any_null(*keys)), df.join(conflicts_df, list(keys), "left_semi")]
    )


def profile_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for the candidate key `keys`."""
    row_count = F.coalesce(F.sum("count"), F.lit(0))
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            row_count.alias("rows_cnt"),
            F.count("*").alias("pk_cnt"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            F.coalesce(F.max("count"), F.lit(0)).alias("max_rows"),
            (row_count == F.count("*")).alias("is_unique"),
        )
    )


def count_rows_per_key(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of every `key` in each of the named single-column DataFrames.

    A single aggregation replaces what would otherwise be one join per pair of tables.
    """
    tagged_df = union_by_name(
        keys_df.toDF("key").withColumn("tag", F.lit(tag))
        for tag, keys_df in enumerate(key_dfs.values())
    )
    counts = [
        F.count_if(F.col("tag") == tag).alias(name) for tag, name in enumerate(key_dfs)
    ]
    return tagged_df.groupBy("key").agg(*counts)


def profile_foreign_keys(
    parent_keys_df: DataFrame, child_key_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count total rows, null references, orphan rows and orphan keys for each child's foreign key."""
    is_null = F.col("key").isNull()
    is_orphan = ~is_null & (F.col("_parent") == 0)

    def build_profile(child_table: str) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(child_table))), F.lit(0))

        return record(
            child_table=F.lit(child_table),
            child_rows=count_rows_where(F.lit(True)),
            null_refs=count_rows_where(is_null),
            orphan_rows=count_rows_where(is_orphan),
            orphan_keys=F.count_if(is_orphan & (F.col(child_table) > 0)),
        )

    counts_df = count_rows_per_key({"_parent": parent_keys_df, **child_key_dfs})
    profiles_df = counts_df.agg(
        F.array(*map(build_profile, child_key_dfs)).alias("profiles")
    )
    return profiles_df.select(F.inline("profiles"))
