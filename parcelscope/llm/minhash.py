"""Near-duplicate document detection using MinHash locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. The rest share a bucket when one band
of their signatures matches, and are linked if they pass a check on the full signatures and then
on the full shingle sets. Buckets are never capped or expanded into all pairs. Instead, each is
resolved in two passes:

1. Compare each member only with the bucket's leader (its smallest id). This connects a large
   cluster of near-duplicates at linear cost.
2. Select candidates from buckets that still span several components: members whose signature is
   similar to one in another component, or all members if they do not fit in one tile. Re-bucket
   each candidate by its rarest shingles, once across all bands, and keep it only where it can still
   meet the threshold. This prefix filter loses no pairs and avoids comparing near misses with an
   entire cluster. Compare the rest in bounded-size tiles, emitting edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.components import connected_components, with_component
from parcelscope.llm.groups import TILE_KEYS, assign_tiles, get_tile_pairs
from parcelscope.llm.prefix_filter import (
    filter_cross_component_entries,
    build_prefix_buckets,
)
from parcelscope.llm.shingles import MINHASH_VALUE_BYTES, SKETCH_FIELDS, MinHash
from parcelscope.llm.steps import stage_with_shuffle_cleanup
from parcelscope.llm.tasks import (
    Columns,
    batch_to_columns,
    map_batches,
    map_groups,
    map_texts,
    chunk_text_batches,
    utf8,
    values,
)
from parcelscope.operators.staging import broadcast_if_small


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 128
) -> DataFrame:
    """Return n_shingles, component_id and kept for each id in `docs` (doc_id, text).

    Text is ASCII-lowercased and split on ASCII whitespace. `component_id` is the smallest id in the
    connected component of near-duplicates, and that document is `kept`. Texts are never truncated.

    Null texts and texts without words have no shingles and match nothing. Rows sharing an id are
    treated as one document, with the edges of all its texts and the largest shingle count. Rows
    with a null id are dropped. Empty input returns an empty result.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), utf8("text").alias("text")
    )
    sketches = stage_with_shuffle_cleanup(
        map_texts(texts, minhash.sketch, SKETCH_FIELDS)
    )
    unique_sketches = stage_with_shuffle_cleanup(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    members = _find_candidate_buckets(unique_sketches, minhash)
    signatures = unique_sketches.select("doc_id", "signature")

    exact_match_edges = sketches.join(
        unique_sketches.select("set_digest", F.col("doc_id").alias("leader")),
        "set_digest",
    ).select("doc_id", "leader")
    leader_components = connected_components(
        exact_match_edges.union(_find_leader_edges(members, signatures, texts, minhash))
    )
    members = with_component(members, leader_components, "doc_id", "component")
    merged_components = connected_components(
        _find_cross_component_edges(members, signatures, texts, minhash, block_rows)
    )

    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    clustered = with_component(shingle_counts, leader_components, "doc_id", "component")
    return with_component(
        clustered, merged_components, "component", "component_id"
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns.

    The row with the smallest id is kept, with ties broken by text. Rows with a null id are dropped.
    """
    kept_ids = find_near_duplicates(docs, minhash).filter("kept").select("doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(kept_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def _find_candidate_buckets(unique_sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with the bucket's size and smallest id."""
    width = minhash.band_rows * MINHASH_VALUE_BYTES
    band = F.col("band")
    banded = unique_sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    ).select(
        F.xxhash64(band, F.substring("signature", band * width + 1, width)).alias(
            "bucket"
        ),
        "doc_id",
    )
    # Stage the aggregate so that adaptive query execution can split skewed buckets in the join.
    buckets = stage_with_shuffle_cleanup(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return stage_with_shuffle_cleanup(banded.join(buckets, "bucket"))


def _fetch_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return stage_with_shuffle_cleanup(
        texts.join(broadcast_if_small(ids.distinct()), "doc_id", "left_semi").distinct()
    )


def _join_pair_column(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Join `column` from `lookup` for each pair's document, and as `other` for its leader."""
    leaders = lookup.select(
        F.col("doc_id").alias("leader"), F.col(column).alias("other")
    )
    return pairs.join(leaders, "leader").join(lookup, "doc_id")


def _find_leader_edges(
    members: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def screen_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            matrices = [
                minhash.signature_matrix(batch[x].to_pylist())
                for x in ("signature", "other")
            ]
            yield batch_to_columns(
                batch.select(["doc_id", "leader"]).filter(
                    minhash.may_be_near(*matrices)
                )
            )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in chunk_text_batches(batches):
            shingle_sets = [
                minhash.shingle_sets(batch[x].to_pylist()) for x in ("text", "other")
            ]
            is_match = list(map(minhash.are_near, *shingle_sets))
            yield batch_to_columns(batch.select(["doc_id", "leader"]).filter(is_match))

    schema = "doc_id long, leader long"
    pairs = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    candidates = stage_with_shuffle_cleanup(
        map_batches(
            _join_pair_column(pairs, signatures, "signature"), screen_pairs, schema
        )
    )
    candidate_texts = _fetch_texts(
        texts, candidates.select(F.explode(F.array("doc_id", "leader")).alias("doc_id"))
    )
    return map_batches(
        _join_pair_column(candidates, candidate_texts, "text"), verify_pairs, schema
    )


def _find_cross_component_edges(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_rows: int,
) -> DataFrame:
    group_keys = ["bucket", *TILE_KEYS]
    member_cols = ["doc_id", "component"]

    def screen_by_signature(df: DataFrame) -> DataFrame:
        tiles = assign_tiles(df.join(signatures, "doc_id"), ["doc_id"], block_rows)
        return map_groups(
            tiles, group_keys, partial(_screen_tile, minhash=minhash), tiles.schema
        )

    # Each leader has already been compared with every member of its bucket.
    members = members.filter((F.col("size") > 2) & (F.col("doc_id") != F.col("leader")))
    unresolved = stage_with_shuffle_cleanup(
        _get_unresolved_members(members.withColumn("anchors", F.lit(True)))
    )
    is_oversized = F.greatest("active_rows", "passive_rows") > block_rows
    oversized = unresolved.filter(is_oversized)
    similar = screen_by_signature(unresolved.filter(~is_oversized))
    candidates = stage_with_shuffle_cleanup(
        oversized.select(member_cols).union(similar.select(member_cols)).distinct()
    )

    candidate_texts = _fetch_texts(texts, candidates.select("doc_id"))
    prefix_entries = filter_cross_component_entries(
        build_prefix_buckets(candidate_texts, minhash).join(candidates, "doc_id")
    )
    screened_tiles = stage_with_shuffle_cleanup(
        screen_by_signature(_get_unresolved_members(prefix_entries))
    )
    return map_groups(
        screened_tiles.join(candidate_texts, "doc_id"),
        group_keys,
        partial(_verify_tile, minhash=minhash),
        "component long, other long",
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that may still yield a new edge, as input for `assign_tiles`.

    A new edge needs an endpoint with `anchors` set and an endpoint outside the bucket's largest
    component. The smaller of these two sets is marked active.
    """
    members = stage_with_shuffle_cleanup(
        members.select("bucket", "doc_id", "component", "anchors")
    )
    bucket_stats = stage_with_shuffle_cleanup(
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("rows"), F.count_if("anchors").alias("anchoring"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("rows", "component"))["component"].alias("largest"),
            F.sum("rows").alias("size"),
            (F.sum("rows") - F.max("rows")).alias("outside"),
            F.sum("anchoring").alias("anchoring"),
        )
        .withColumn("active_rows", F.least("outside", "anchoring"))
        .filter(F.col("active_rows") > 0)
    )
    is_outside = F.col("component") != F.col("largest")
    is_active = F.when(
        F.col("anchoring") < F.col("outside"), F.col("anchors")
    ).otherwise(is_outside)
    return members.join(bucket_stats, "bucket").select(
        "bucket",
        "doc_id",
        "component",
        is_active.alias("active"),
        "active_rows",
        (F.col("size") - F.col("active_rows")).alias("passive_rows"),
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    left, right, pair_mask = get_tile_pairs(tile)
    components = values(tile, "component")
    left_idx, right_idx = np.nonzero(
        pair_mask & (components[left, None] != components[right])
    )
    left_idx = left[left_idx]
    right_idx = right[right_idx]
    signatures = minhash.signature_matrix(tile["signature"].to_pylist())
    is_candidate = minhash.may_be_near(signatures[left_idx], signatures[right_idx])
    return left_idx[is_candidate], right_idx[is_candidate]


def _screen_tile(tile: pa.RecordBatch, minhash: MinHash) -> Iterator[Columns]:
    """Keep the rows that belong to a candidate pair, so that only their texts need fetching."""
    candidate_idx = np.union1d(*_find_candidate_pairs(tile, minhash))
    if len(candidate_idx):
        yield batch_to_columns(tile.take(candidate_idx))


def _verify_tile(tile: pa.RecordBatch, minhash: MinHash) -> Iterator[Columns]:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    shingle_sets = [
        shingles
        for chunk in chunk_text_batches([tile])
        for shingles in minhash.shingle_sets(chunk["text"].to_pylist())
    ]
    components = values(tile, "component")
    merged = components.copy()
    for left, right in zip(*_find_candidate_pairs(tile, minhash)):
        low, high = sorted((merged[left], merged[right]))
        if low != high and minhash.are_near(shingle_sets[left], shingle_sets[right]):
            merged[merged == high] = low
    changed = merged != components
    if changed.any():
        yield {"component": components[changed], "other": merged[changed]}
