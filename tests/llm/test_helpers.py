"""Tests for word hashing, tiling, connected components and sampling."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm.components import connected_components
from parcelscope.llm.groups import TILE_KEYS, assign_tiles, get_tile_pairs
from parcelscope.llm.sampling import hash_sample, collect_most_frequent
from parcelscope.llm.tasks import map_groups, values
from parcelscope.llm.words import LETTERS_AND_DIGITS, NOT_WHITESPACE, WordBatch
from tests import support
from tests.llm.support import brute_force_components, table

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "-",
    "7",
    "abcdefgh",
    "x" * 31,
    "\N{NO-BREAK SPACE}",
]
WORD_PATTERNS = {
    NOT_WHITESPACE: rb"[^\x20\x09-\x0D]+",
    LETTERS_AND_DIGITS: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS))),
    st.sampled_from(list(WORD_PATTERNS)),
)
def test_hashes_are_equal_iff_words_are_equal(fragment_lists, word_chars):
    texts = ["".join(fragments).encode() for fragments in fragment_lists]
    expected = [re.findall(WORD_PATTERNS[word_chars], text.lower()) for text in texts]
    batch = WordBatch.of(texts, word_chars)
    assert batch.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    hashes = batch.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    sizes = {0: (40, 25), 1: (1, 30), 2: (3, 0), 3: (0, 5)}
    rows = [
        (group, 100 * group + i, i < active, active, passive)
        for group, (active, passive) in sizes.items()
        for i in range(active + passive)
    ]
    schema = "team int, id long, active boolean, active_rows long, passive_rows long"

    def emit_pairs(tile):
        left, right, pair_mask = get_tile_pairs(tile)
        ids, (a, b) = values(tile, "id"), np.nonzero(pair_mask)
        yield {"a": ids[left[a]], "b": ids[right[b]], "size": [tile.num_rows] * len(a)}

    tiles = assign_tiles(table(spark, rows, schema), ["id"], block_rows=6)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = map_groups(
            tiles, ["team", *TILE_KEYS], emit_pairs, "a long, b long, size int"
        ).collect()
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert Counter((min(a, b), max(a, b)) for a, b, _ in result) == Counter(expected)
    assert max(row.size for row in result) <= 24


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(999, leaf) for leaf in range(500, 800)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    result = connected_components(
        table(spark, [*edges, *edges[:5], (None, 1)], "a long, b long")
    )
    expected = brute_force_components(range(1000), edges)
    assert sorted(result.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_hash_sample_is_near_target_size_and_independent_of_partitioning(spark):
    samples = [
        sorted(
            hash_sample(
                spark.range(0, 5000, 1, num_partitions), ["id"], 500, 5000
            ).collect()
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 430 < len(samples[0]) < 570


def test_most_frequent_excludes_ties_that_would_exceed_limit(spark):
    counts = table(spark, zip("abcde", [9, 5, 2, 2, 1]), "word string, n long")
    words_by_limit = {
        limit: sorted(row.word for row in collect_most_frequent(counts, limit))
        for limit in (0, 3, 4)
    }
    assert words_by_limit == {0: [], 3: [*"ab"], 4: [*"abcd"]}
