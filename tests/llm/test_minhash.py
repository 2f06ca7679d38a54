"""Tests for MinHash near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm.minhash import drop_near_duplicates, find_near_duplicates
from parcelscope.llm.prefix_filter import (
    filter_cross_component_entries,
    build_prefix_buckets,
)
from parcelscope.llm.shingles import MinHash
from parcelscope.llm.tasks import map_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    make_text,
    brute_force_components,
    table,
    make_words,
)


def brute_force_dedup(texts, size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
        } - {()}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = brute_force_components(shingle_sets, edges)
    return sorted(
        (x, len(shingle_sets[x]), components[x], components[x] == x)
        for x in shingle_sets
    )


def assign_shuffled_ids(texts):
    return dict(zip(random.Random(3).sample(range(len(texts)), len(texts)), texts))


@pytest.mark.parametrize("size", [2, 5])
def test_duplicate_groups_match_brute_force(spark, size):
    rng = random.Random(size)
    base_words = make_words(120, 1)
    chain_words = make_words(400, 2)
    boundary_words = make_words(99 + size, 3)
    texts = [None, None, "", " \n", "one", "ONE", "one two", "É", "é", "one " * 50]
    # A near-duplicate chain with disjoint ends, then one pair at the threshold and one just below it.
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:-20]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        make_text(50_000, 4),
        make_text(50_000, 4) + " end",
        make_text(30_000, 4) + make_text(30_000, 5),
    ]
    texts += [
        " ".join(
            f"edit{variant}" if rng.random() < 0.13 / size else word
            for word in base_words
        )
        for variant in range(80)
    ]
    texts = assign_shuffled_ids(
        texts
        + [make_text(40, 6)] * 60
        + [make_text(30, seed) for seed in range(10, 40)]
    )
    docs = table(spark, texts.items(), DOCS_SCHEMA, clashing=True)
    result = find_near_duplicates(docs, MinHash(shingle_words=size), block_rows=8)
    assert sorted(result.collect()) == brute_force_dedup(texts, size)


@pytest.mark.parametrize("block_rows", [1, 8], ids=["crowded", "tiled"])
def test_finds_pair_when_neither_document_is_a_bucket_representative(spark, block_rows):
    passage = make_text(120, 0)
    texts = {doc_id: f"{passage} {make_text(20, 1 + doc_id)}" for doc_id in range(60)}
    texts |= {
        100: f"{passage} {make_text(14, 100)}",
        101: f"{passage} {make_text(14, 101)}",
    }
    result = find_near_duplicates(
        table(spark, texts.items(), DOCS_SCHEMA), MinHash(2), block_rows
    )
    expected = brute_force_dedup(texts, 2)
    assert sorted(result.collect()) == expected
    assert [row[0] for row in expected if not row[3]] == [101]


def test_prefix_buckets_cover_all_similar_pairs_and_ignore_boilerplate(spark):
    rng = random.Random(0)
    vocabulary = make_words(24, 0)
    shingle_sets = [
        set(rng.sample(vocabulary, rng.randint(14, 22))) for _ in range(120)
    ]
    texts = [
        *map(" ".join, shingle_sets),
        *(f"{make_text(85, 1)} {make_text(15, seed)}" for seed in range(2, 60)),
    ]
    entries = build_prefix_buckets(
        table(spark, enumerate(texts), DOCS_SCHEMA), MinHash(1)
    ).collect()
    candidate_pairs = {
        (a.doc_id, b.doc_id)
        for a in entries
        if a.anchors
        for b in entries
        if a[0] == b[0]
    }
    all_pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (i, j) for (i, a), (j, b) in all_pairs if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert similar_pairs and all(
        (i, j) in candidate_pairs or (j, i) in candidate_pairs for i, j in similar_pairs
    )
    assert max(map(max, candidate_pairs)) < len(shingle_sets)


def test_near_misses_are_not_compared_with_every_group_member(spark, monkeypatch):
    # Synthetic copies of one text with 1 to 12 words replaced. At nine, similarity falls below the threshold.
    rng = random.Random(0)
    base_words = make_words(150, 1)
    vocabulary = make_words(2_000, 2)
    texts = {0: " ".join(base_words)}
    for doc_id in range(1, 400):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(1, 12))
        edited = (
            rng.choice(vocabulary) if i in edit_positions else word
            for i, word in enumerate(base_words)
        )
        texts[doc_id] = " ".join(edited)
    tile_row_counts = {"signatures": 0, "texts": 0}

    def map_groups_spy(tiles, *args):
        tile_row_counts[
            "texts" if "text" in tiles.columns else "signatures"
        ] += tiles.count()
        return map_groups(tiles, *args)

    monkeypatch.setattr("parcelscope.llm.minhash.map_groups", map_groups_spy)
    result = find_near_duplicates(
        table(spark, texts.items(), DOCS_SCHEMA), MinHash(2), block_rows=16
    )
    assert sorted(result.collect()) == brute_force_dedup(texts, 2)
    assert tile_row_counts["texts"] <= len(texts)
    assert 0 < tile_row_counts["signatures"] <= 10 * len(texts)


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_pruned_buckets_retain_all_similar_cross_component_pairs(spark, threshold):
    rng = random.Random(0)
    shingle_sets = [
        set(rng.sample(make_words(22, doc_id % 40), rng.randint(14, 22)))
        for doc_id in range(240)
    ]
    entries = build_prefix_buckets(
        table(spark, enumerate(map(" ".join, shingle_sets)), DOCS_SCHEMA),
        MinHash(1, threshold),
    )
    rows = filter_cross_component_entries(
        entries.withColumn("component", F.col("doc_id") % 3)
    ).collect()
    candidate_pairs = {
        (a.doc_id, b.doc_id) for a in rows if a.anchors for b in rows if a[0] == b[0]
    }
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if i % 3 != j % 3 and 10 * len(a & b) >= round(10 * threshold) * len(a | b)
    ]
    assert similar_pairs and all(
        (i, j) in candidate_pairs or (j, i) in candidate_pairs for i, j in similar_pairs
    )


def test_pair_sharing_many_rare_shingles_appears_in_one_bucket(spark):
    texts = [f"{make_text(3_000, 0)} {make_text(20, seed)}" for seed in (1, 2)]
    entries = build_prefix_buckets(
        table(spark, enumerate(texts), DOCS_SCHEMA), MinHash(2)
    )
    rows = filter_cross_component_entries(
        entries.withColumn("component", F.col("doc_id"))
    ).collect()
    assert sorted(row.doc_id for row in rows) == [0, 1]
    assert rows[0].bucket == rows[1].bucket


def test_keeps_one_full_row_per_duplicate_group_and_drops_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A  b"), (3, "c"), (3, "d"), (4, "d")]
    rows += [(5, None), (None, "e")]
    docs = table(spark, rows, DOCS_SCHEMA, clashing=True)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert sorted(deduped_docs.select("doc_id", "text").collect()) == [
        (1, "a b"),
        (3, "c"),
        (5, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(table(spark, [], DOCS_SCHEMA)).collect() == []


def test_signature_agreement_matches_independent_hash_functions():
    minhash, agreements = MinHash(shingle_words=1), []
    for seed in range(300):
        text_pair = [
            " ".join(words).encode()
            for words in (make_words(100, seed)[:90], make_words(100, seed)[10:])
        ]
        first, second = minhash.signature_matrix(minhash.sketch(text_pair)["signature"])
        agreements.append((first == second).mean())
    assert np.mean(agreements) == pytest.approx(0.8, abs=0.005)
    assert np.std(agreements) == pytest.approx(
        (0.8 * 0.2 / minhash.minima) ** 0.5, rel=0.15
    )
