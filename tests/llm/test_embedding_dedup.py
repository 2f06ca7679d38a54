"""Tests for embedding deduplication, checked against a brute-force pairwise comparison."""

import numpy as np
import pytest

from parcelscope.llm.embedding_dedup import find_embedding_duplicates
from parcelscope.llm.multi_index import MultiIndex, sample_neighbours_at_cosine
from tests.llm.support import brute_force_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_unit_vectors(rng, count, dim=32):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_embedding_dedup(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = find_embedding_duplicates(
        table(spark, rows, VECTORS_SCHEMA, clashing=True), **options
    )
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return result.orderBy("vec_id").toPandas(), adjacency


def test_traversal_visits_cells_in_distance_order():
    vectors = make_unit_vectors(np.random.default_rng(0), 200)
    index = MultiIndex.fit(vectors, 7)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    rows, cells = index.traverse(vectors, reach=0.2)
    for row, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        expected = [
            x for x in np.argsort(distances) if distances[x] <= distances.min() + 0.2
        ]
        assert cells[rows == row].tolist() == expected


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = make_unit_vectors(rng, 1500)
    vectors = np.vstack(
        [
            base,
            sample_neighbours_at_cosine(base, 0.9801, 5),
            sample_neighbours_at_cosine(base, 0.9799, 6),
        ]
    )
    result, adjacency = run_embedding_dedup(
        spark, vectors, np.arange(4500) % 2, sample_rows=1000
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.98 * adjacency.sum() > 0


@pytest.mark.parametrize("in_core", [0, 280])
def test_link_counts_and_components_are_exact_with_skewed_cells_and_duplicates(
    spark, in_core
):
    rng = np.random.default_rng(2)
    centre = np.tile(make_unit_vectors(rng, 1), (300, 1))
    angles = np.arange(20) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    cluster = sample_neighbours_at_cosine(
        centre[:in_core], 0.997, 1
    ), sample_neighbours_at_cosine(centre[in_core:], 0.986)
    vectors = rng.permutation(
        np.vstack([*cluster, centre[:100], chain, make_unit_vectors(rng, 200)])
    )
    result, adjacency = run_embedding_dedup(
        spark,
        vectors,
        np.zeros(620, int),
        target_recall=1.0,
        recall_queries=620,
        block_rows=32,
    )
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    expected = brute_force_components(range(620), np.argwhere(adjacency).tolist())
    assert result.component_id.tolist() == list(expected.values())
    assert result.kept.tolist() == [
        node == component_id for node, component_id in expected.items()
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (None, [1.0, 2.0], 0)]
    rows += [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1e300, 2e300], 0),
        (32, [1e-300, 2e-300], 0),
    ]
    result = sorted(
        find_embedding_duplicates(table(spark, rows, VECTORS_SCHEMA)).collect()
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22, 23]]
    assert result == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []
