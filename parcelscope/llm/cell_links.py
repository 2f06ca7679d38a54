"""Verify candidate vector pairs within the cells of an index, including heavily skewed cells.

Each cell is compared in bounded-size tiles that emit a count and one edge per vector instead of
every matching pair. The core of an oversized cell is the set of vectors within half the threshold
angle of its centroid. By the triangle inequality they all match each other, so their edges are
counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.groups import TILE_KEYS, assign_tiles, get_tile_pairs
from parcelscope.llm.multi_index import scale_vectors
from parcelscope.llm.tasks import Columns, map_groups, values
from parcelscope.operators.staging import broadcast_if_small

CELL_KEYS = ["scope", "cell"]
ROUNDING_TOLERANCE = 1e-9


def find_edges_within_cells(
    assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return (vec_id, links, root) rows: a vector's partial edge count and a connected vector.

    `assignments` must be materialized and contain `CELL_KEYS`, `vec_id`, `vector`, `copies` (the
    number of identical vectors) and `resident` (whether this is the vector's primary cell). Pairs
    of non-residents are skipped, since they are compared in the primary cell of one of them.
    """
    flagged = _with_core_flag(assignments, threshold, block_rows)
    is_resident = F.col("resident")
    is_core = F.col("core")
    by_core = F.col("by_core")
    cell_stats = broadcast_if_small(
        flagged.groupBy(*CELL_KEYS).agg(
            (F.count_if(~is_core) < F.count_if(is_resident)).alias("by_core"),
            F.least(F.count_if(~is_core), F.count_if(is_resident)).alias("active_rows"),
            F.greatest(F.count_if(is_core), F.count_if(~is_resident)).alias(
                "passive_rows"
            ),
            F.sum(F.when(is_core, F.col("copies"))).alias("in_core"),
            F.sum(F.when(is_core & is_resident, F.col("copies"))).alias(
                "resident_in_core"
            ),
            F.min(F.when(is_core & is_resident, F.col("vec_id"))).alias("root"),
        )
    )
    edge_count = F.when(is_resident, F.col("in_core") - F.col("copies"))
    core_edges = (
        flagged.filter(is_core)
        .join(cell_stats.filter(by_core), CELL_KEYS)
        .select(
            "vec_id",
            edge_count.otherwise(F.col("resident_in_core")).alias("links"),
            "root",
        )
    )
    is_active = F.when(by_core, ~is_core).otherwise(is_resident).alias("active")
    candidates = flagged.join(cell_stats, CELL_KEYS).select(
        *assignments.columns, is_active, "active_rows", "passive_rows"
    )
    verified_edges = map_groups(
        assign_tiles(candidates, ["vec_id"], block_rows),
        [*CELL_KEYS, *TILE_KEYS],
        partial(_verify_tile, threshold=threshold),
        "vec_id long, links long, root long",
    )
    return verified_edges.union(core_edges)


def _with_core_flag(
    assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Add a `core` flag for vectors close to the centroid of an oversized cell.

    Correctness does not depend on the centroid, so it is estimated from a sample of about
    `block_rows` resident vectors.
    """
    residents = assignments.filter("resident")
    oversized_cells = (
        residents.groupBy(*CELL_KEYS).count().filter(F.col("count") > block_rows)
    )
    centroids = broadcast_if_small(
        residents.join(broadcast_if_small(oversized_cells), CELL_KEYS)
        .filter(F.pmod(F.xxhash64("vec_id"), "count") < block_rows)
        .select(*CELL_KEYS, F.posexplode("vector"))
        .groupBy(*CELL_KEYS, "pos")
        .agg(F.median("col").alias("middle"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.array_sort(F.collect_list(F.struct("pos", "middle")))["middle"].alias(
                "centre"
            )
        )
    )
    # Vectors whose squared norms could overflow or underflow fall back to tile comparison.
    norms = [F.sqrt(_dot(name, name)) for name in ("centre", "vector")]
    safe_norms = [F.when(norm.between(1e-100, 1e100), norm) for norm in norms]
    cosine = F.when(
        F.col("centre").isNotNull(),
        _dot("centre", "vector") / safe_norms[0] / safe_norms[1],
    )
    is_core = cosine >= math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
    joined = assignments.join(centroids, CELL_KEYS, "left")
    return joined.select(
        *assignments.columns, F.coalesce(is_core, F.lit(False)).alias("core")
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    left, right, pair_mask = get_tile_pairs(tile)
    is_resident = values(tile, "resident")
    pair_mask &= is_resident[left, None] | is_resident[right]
    matrix, norms = scale_vectors(tile["vector"], len(tile["vector"][0]))
    cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    left_matches, right_matches = np.nonzero(pair_mask & (cosines >= threshold))
    if not len(left_matches):
        return
    src = np.concatenate([left[left_matches], right[right_matches]])
    dst = np.concatenate([right[right_matches], left[left_matches]])
    degrees = np.zeros(tile.num_rows, np.int64)
    roots = np.arange(tile.num_rows)
    np.add.at(degrees, src, values(tile, "copies")[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    ids = values(tile, "vec_id")
    has_edges = degrees > 0
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    yield {
        "vec_id": ids[has_edges],
        "links": degrees[has_edges],
        "root": min_ids[roots[has_edges]],
    }
