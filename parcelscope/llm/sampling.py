"""Build size-limited samples and vocabularies for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from parcelscope.operators.staging import materialize

_HASH_BUCKETS = 1 << 40


def hash_sample(df: DataFrame, keys: Sequence[str], size: int, total: int) -> DataFrame:
    """Sample about `size` of `total` rows, or all if there are fewer, and deduplicate by `keys`.

    Rows are selected by a hash of `keys`, so the sample does not depend on partitioning.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
    return df.filter(
        bucket < _HASH_BUCKETS * min(size, total) // max(total, 1)
    ).dropDuplicates(list(keys))


def collect_most_frequent(counts: DataFrame, size: int) -> list[Row]:
    """Collect at most `size` rows with the highest `n`. Tied rows are kept or dropped together.

    The cutoff is computed from the small set of distinct counts, because a sort with a limit would
    collect `size` rows from every partition.
    """
    counts = materialize(counts)
    running_total = F.sum("count").over(Window.orderBy(F.desc("n")))
    top_counts = (
        counts.groupBy("n")
        .count()
        .withColumn("fits", running_total <= size)
        .filter("fits")
    )
    return counts.filter(F.col("n") >= top_counts.agg(F.min("n")).scalar()).collect()
