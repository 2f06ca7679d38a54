"""Salted joins of sequence-numbered child rows to their parents on a potentially skewed key.

Adaptive query execution detects skew by compressed size. After column pruning, the child rows of
one parent are nearly identical and compress so well that a hot key can go undetected. Deriving
the salt from the sequence number avoids relying on that heuristic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.staging import broadcast_if_small

# Each block of ROWS_PER_SALT consecutive child rows shares a salt, cycling through NUM_SALTS values.
ROWS_PER_SALT = 2000
NUM_SALTS = 16_384


def salted_join(
    df: DataFrame,
    parent_df: DataFrame,
    child_df: DataFrame,
    join_key: str,
    sequence_col: str,
    how: str,
) -> DataFrame:
    """Inner- or left-join `df`, which must derive from `child_df`, to `parent_df` on `join_key`.

    `sequence_col` is unique within a parent, so only parents with high sequence numbers can be hot
    keys. Parquet statistics locate those rows without a full scan. If none exist, skip salting.
    """
    overflow_df = child_df.filter(
        ~F.col(sequence_col).between(1 - ROWS_PER_SALT, ROWS_PER_SALT - 1)
    )
    if overflow_df.count() == 0:
        return df.join(parent_df, join_key, how)
    salt = F.call_function("div", F.col(sequence_col), F.lit(ROWS_PER_SALT)) % NUM_SALTS
    salts_df = overflow_df.select(
        join_key, F.explode(F.array(salt, F.lit(0))).alias("_salt")
    )
    replicated_df = parent_df.join(
        broadcast_if_small(salts_df.distinct()), join_key, "left"
    ).fillna(0, ["_salt"])
    salted_df = df.withColumn("_salt", F.coalesce(salt, F.lit(0)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
