"""Prefix filtering (Xiao et al., 2008) to separate documents that share boilerplate.

With shingles sorted rarest first, two sets with Jaccard similarity >= t share a shingle within the
first 1 - t of the larger set and the first (1 - t) / (1 + t) of the smaller. Bucketing by these
prefixes therefore loses no pairs, and boilerplate common to all documents generates no candidates.

Two sets have no overlap before their rarest common shingle. A set of s shingles, with r at or after
that position, thus cannot match a set larger than r (1 + t) / t - s: its `reach` for that shingle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.shingles import MinHash
from parcelscope.llm.steps import stage_with_shuffle_cleanup
from parcelscope.llm.tasks import Columns, map_texts

# Prevents floating-point rounding from excluding a pair exactly at the threshold.
_ROUNDING_MARGIN = 1 + 1e-9


def build_prefix_buckets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket documents by prefix shingle, returning (bucket, doc_id, anchors, size, reach).

    Any two near-duplicates share a bucket in which at least one has `anchors` set and neither's
    `size` exceeds the other's `reach`.
    """

    def compute_shingles(chunk: list[bytes]) -> Columns:
        return {
            "shingles": [
                hashes.view(np.int64) for hashes in minhash.shingle_sets(chunk)
            ]
        }

    versioned_texts = texts.select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    )
    entries = (
        map_texts(versioned_texts, compute_shingles, "shingles array<long>")
        .withColumn("size", F.size("shingles"))
        .select("doc_id", "version", "size", F.explode("shingles").alias("bucket"))
    )
    shared_shingles = stage_with_shuffle_cleanup(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "bucket"
    )
    overlap_factor = (1 + 1 / minhash.threshold) * _ROUNDING_MARGIN
    size, reach = F.col("size"), F.col("reach")
    return (
        entries.join(shared_shingles, "bucket")
        .withColumn(
            "reach", F.row_number().over(frequency_window) * overlap_factor - size
        )
        .filter(reach >= size * minhash.threshold)
        .select("bucket", "doc_id", (reach >= size).alias("anchors"), "size", "reach")
    )


def filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Prune `build_prefix_buckets` rows that have been joined with their document's `component`.

    Returns (bucket, doc_id, component, anchors). Any two near-duplicates from different components
    still share a bucket in which at least one has `anchors` set.
    """
    entries = stage_with_shuffle_cleanup(entries)
    mixed_buckets = stage_with_shuffle_cleanup(
        entries.groupBy("bucket")
        .agg(
            (F.min("component") != F.max("component")).alias("is_mixed"),
            F.max_by("component", "reach").alias("central"),
            # A passage's shingles yield nearly identical buckets; merge them to compare only once.
            F.xxhash64(F.min("doc_id"), F.max("doc_id")).alias("merged"),
        )
        .filter("is_mixed")
    )
    entries = stage_with_shuffle_cleanup(entries.join(mixed_buckets, "bucket"))
    is_central = F.col("component") == F.col("central")
    non_central = stage_with_shuffle_cleanup(
        _apply_size_filter(entries.filter(~is_central), entries)
    )
    return (
        non_central.union(_apply_size_filter(entries.filter(is_central), non_central))
        .groupBy(F.col("merged").alias("bucket"), "doc_id", "component")
        .agg(F.bool_or("anchors").alias("anchors"))
    )


def _apply_size_filter(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep entries with reach >= min size and size <= max reach of their bucket's `candidates`."""
    bounds = candidates.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    in_bounds = (F.col("reach") >= F.col("smallest")) & (
        F.col("size") <= F.col("furthest")
    )
    return (
        entries.join(stage_with_shuffle_cleanup(bounds), "bucket")
        .filter(in_bounds)
        .select(entries.columns)
    )
