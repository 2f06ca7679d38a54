"""Cluster near-duplicate embeddings by cosine similarity using an inverted multi-index.

Identical vectors are deduplicated into one row with a count. Each vector is assigned to its nearest
cell and probes neighbouring cells within the radius needed for the target recall. Vectors only
probe cells with a higher id than their own, so each pair is compared at most once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import record
from parcelscope.llm.cell_links import find_edges_within_cells
from parcelscope.llm.components import connected_components, with_component
from parcelscope.llm.multi_index import (
    MultiIndex,
    sample_neighbours_at_cosine,
    normalize_vectors,
)
from parcelscope.llm.sampling import hash_sample
from parcelscope.llm.tasks import Columns, batch_to_columns, map_batches, values
from parcelscope.operators.staging import materialize

log = logging.getLogger(__name__)

# Target number of vectors per cell for the largest label; determines the codebook size.
CELL_ROWS = 64
SAMPLE_ROWS_PER_CODEWORD = 8
PROBE_RADIUS_STEP = 0.001
_BATCH_ROWS = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.995,
    sample_rows: int = 16_384,
    recall_queries: int = 512,
    block_rows: int = 256,
) -> DataFrame:
    """Return n_links, component_id and kept for each id in `embeddings` (vec_id, embedding, label).

    Two vectors with the same label and dimension share an edge if the index yields them as a
    candidate pair and their double-precision cosine similarity is at least `threshold`.
    `component_id` is the minimum id in the connected component, and that vector is marked `kept`.
    Every row is indexed. The codebooks are fitted on about `sample_rows` vectors, of which
    `recall_queries` are compared with all rows to calibrate the probe radius.

    A vector has no edges if it or its label is null, or if it is empty, all zeros or contains a
    null or non-finite element. For duplicate ids the minimum usable vector is used. Rows with a
    null id are dropped. Empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must lie above 0 and up to 1"
        )
    prepared = materialize(_prepare_vectors(embeddings))
    deduped = materialize(
        prepared.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("usable"),
        )
        .toDF("digest", "vec_id", "copies", "usable")
    )
    vectors = deduped.select("vec_id", "copies", "usable.*")
    index, radius = _fit_index(
        vectors, threshold, target_recall, sample_rows, recall_queries
    )
    edges = materialize(
        find_edges_within_cells(
            _assign_probe_cells(vectors, index, radius), threshold, block_rows
        )
    )

    components_by_digest = materialize(
        with_component(
            deduped.drop("usable").join(
                edges.groupBy("vec_id").sum("links"), "vec_id", "left"
            ),
            connected_components(edges.select("vec_id", "root")),
            "vec_id",
            "component_id",
        ).select(
            "digest",
            "component_id",
            (F.coalesce("sum(links)", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    valid_rows = prepared.select("vec_id", "digest").join(
        components_by_digest, "digest"
    )
    invalid_rows = prepared.filter(F.col("digest").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return (
        valid_rows.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each id's validated vector and blocking key (`scope`), with a 128-bit digest."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    scope = F.concat(F.size(vector), F.lit(":"), F.col("label").cast("string"))
    usable = F.when(is_valid & scope.isNotNull(), record(scope=scope, vector=vector))
    digest = F.concat_ws(":", F.xxhash64("usable"), F.xxhash64(F.lit(1), "usable"))
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(usable).alias("usable"))
        .withColumn("digest", F.when(F.col("usable").isNotNull(), digest))
    )


def _fit_index(
    vectors: DataFrame,
    threshold: float,
    target_recall: float,
    sample_rows: int,
    query_rows: int,
) -> tuple[Broadcast[MultiIndex], float]:
    """Fit the codebooks and calibrate the probe radius to achieve the target recall.

    The target must be met on ground-truth pairs found by brute force. Since those may be few, it
    must also be met on synthetic pairs whose similarity is exactly the threshold.
    """
    sc = vectors.sparkSession.sparkContext
    total_rows, max_scope_rows = (
        vectors.groupBy("scope").count().agg(F.sum("count"), F.max("count")).first()
    )
    sample = (
        hash_sample(vectors, ["vec_id"], sample_rows, total_rows or 0)
        .toArrow()
        .sort_by("vec_id")
    )
    if not sample.num_rows:
        return sc.broadcast(MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))), 0.0
    sample_vectors = sample["vector"].combine_chunks()
    unit_vectors = normalize_vectors(
        sample_vectors, int(np.median(sample_vectors.value_lengths()))
    )
    codebook_size = min(
        math.sqrt(max_scope_rows / CELL_ROWS),
        len(unit_vectors) / SAMPLE_ROWS_PER_CODEWORD,
    )
    index = MultiIndex.fit(unit_vectors, math.ceil(codebook_size))

    row_indices = np.arange(len(unit_vectors))
    synthetic_radii = index.reach_needed(
        unit_vectors,
        sample_neighbours_at_cosine(unit_vectors, threshold),
        (row_indices, row_indices),
    )
    queries = sample.take(
        np.random.default_rng(0).permutation(row_indices)[:query_rows]
    )
    broadcast_index = sc.broadcast(index)
    broadcast_queries = sc.broadcast(queries)
    count_pairs = partial(
        _count_true_pairs_by_radius,
        index=broadcast_index,
        queries=broadcast_queries,
        threshold=threshold,
    )
    histogram = (
        map_batches(vectors, count_pairs, "step long, pairs long")
        .groupBy("step")
        .sum("pairs")
    )
    steps, pair_counts = np.array(sorted([(0, 0), *map(tuple, histogram.collect())])).T
    empirical_radius = (
        steps[
            np.searchsorted(np.cumsum(pair_counts), target_recall * pair_counts.sum())
        ]
        * PROBE_RADIUS_STEP
    )
    radius = float(max(empirical_radius, np.quantile(synthetic_radii, target_recall)))
    num_found = pair_counts[steps * PROBE_RADIUS_STEP <= radius].sum()
    log.info(
        "a reach of %.3f finds %d of the %d pairs of brute force",
        radius,
        num_found,
        pair_counts.sum(),
    )
    return broadcast_index, radius


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def _count_true_pairs_by_radius(
    batches: Iterator[pa.RecordBatch],
    index: Broadcast[MultiIndex],
    queries: Broadcast[pa.Table],
    threshold: float,
) -> Iterator[Columns]:
    """Count the queries' ground-truth pairs by the probe radius needed to retrieve them."""
    multi_index = index.value
    query_table = queries.value
    left = normalize_vectors(query_table["vector"].combine_chunks(), multi_index.width)
    ids = query_table["vec_id"].to_numpy()
    scopes = query_table["scope"].to_numpy()
    for batch in _split_batches(batches):
        right = normalize_vectors(batch["vector"], multi_index.width)
        a, b = np.nonzero(left @ right.T >= threshold)
        is_match = (ids[a] != values(batch, "vec_id")[b]) & (
            scopes[a] == values(batch, "scope")[b]
        )
        radii = multi_index.reach_needed(left, right, (a[is_match], b[is_match]))
        steps, pair_counts = np.unique(
            np.ceil(radii / PROBE_RADIUS_STEP).astype(np.int64), return_counts=True
        )
        yield {"step": steps, "pairs": pair_counts}


def _assign_probe_cells(
    vectors: DataFrame, index: Broadcast[MultiIndex], radius: float
) -> DataFrame:
    """Emit each vector once for its nearest cell (`resident`) and once per other cell it probes."""

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        multi_index = index.value
        for batch in _split_batches(batches):
            row_indices, cells = multi_index.traverse(
                normalize_vectors(batch["vector"], multi_index.width), radius
            )
            nearest_cells = cells[: batch.num_rows][row_indices]
            mask = cells >= nearest_cells
            yield {
                **batch_to_columns(batch.take(row_indices[mask])),
                "cell": cells[mask],
                "resident": (cells == nearest_cells)[mask],
            }

    fields = "vec_id long, copies long, scope string, vector array<double>"
    return materialize(
        map_batches(vectors, probe_cells, f"{fields}, cell long, resident boolean")
    )
