"""Tests for tokenization, Karmarkar-Karp differencing and sequence packing."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelscope.llm.differencing import partition_into_windows, pack_windows
from parcelscope.llm.packing import POOL_DOCUMENTS, assemble_sequences, pack_documents
from parcelscope.llm.tokenization import (
    PLAIN_LETTERS,
    ids_to_bytes,
    load_encoder,
    get_tokenizer_path,
)
from tests.llm.support import DOCS_SCHEMA, make_text, table

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'",
    "n't",
    "ΟΔΟΣ",
    "İ",
    "J\u030c",
    "\u0301",
    "\u2000",
    "\x85",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    " ",
    "\n",
    "\x1c",
    "\0",
    ".",
    "!!",
    "42",
    "word",
    "📦",
    "漢字",
    "Ünï",
]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encode = load_encoder(get_tokenizer_path(name))
    texts = [
        "".join(
            rng.choice(rng.choice([EDGE_CASE_FRAGMENTS, PLAIN_LETTERS]))
            for _ in range(i % 20)
        )
        for i in range(3000)
    ]
    expected = [
        ids_to_bytes(reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encode([text.encode() for text in texts]) == expected
    assert encode([b""]) == [b""]


def test_differencing_matches_textbook_partitions():
    assert sorted(load for load, _ in partition_into_windows([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in partition_into_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_only_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_each_piece_is_packed_once_within_window_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(piece for window in windows for piece in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[piece] for piece in window) <= 50 for window in windows)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = {doc_id: make_text(doc_id % 40, doc_id) for doc_id in range(700)}
    texts |= {-1: None, -2: "", -3: make_text(30_000, 0), None: "no id"}
    docs = table(spark, texts.items(), DOCS_SCHEMA, clashing=True)
    pieces = pack_documents(docs, vocabulary, end_id=1, capacity=200)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 0, 200).collect()
    }

    restored = defaultdict(list)
    piece_rows = pieces.collect()
    for piece in sorted(piece_rows, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(restored[piece.doc_id])
            and piece.offset in sequence.piece_offsets
        )
        restored[piece.doc_id] += sequence.input_ids[
            piece.offset : piece.offset + piece.length
        ]
    encode = Tokenizer.from_file(vocabulary).encode
    assert restored == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert all(piece.doc_tokens == len(restored[piece.doc_id]) for piece in piece_rows)
    total_tokens = sum(map(len, restored.values()))
    assert (
        sum(row.n_tokens for row in sequences.values())
        == total_tokens
        >= 0.96 * 200 * len(sequences)
    )
    repartitioned_rows = pack_documents(
        docs.repartition(5), vocabulary, end_id=1, capacity=200
    ).collect()
    assert sorted(repartitioned_rows, key=repr) == sorted(piece_rows, key=repr)


def test_documents_too_long_to_share_a_window_are_split_to_limit_padding(
    spark, vocabulary
):
    docs = table(spark, [(doc_id, "a " * 32) for doc_id in range(200)], DOCS_SCHEMA)
    pieces = pack_documents(docs, vocabulary, end_id=1, capacity=64)
    assert pieces.select("sequence_id").distinct().count() <= 200 * 33 / 64 / 0.96


@pytest.mark.parametrize(("text", "padded_to"), [("a", 4), ("a a", 16)])
def test_duplicate_rows_are_packed_and_power_of_two_lengths_are_not_padded(
    spark, vocabulary, text, padded_to
):
    pieces = pack_documents(
        table(spark, [(1, text)] * 2, DOCS_SCHEMA), vocabulary, end_id=1, capacity=16
    )
    (sequence,) = assemble_sequences(pieces, pad_id=0, capacity=16).collect()
    assert (len(sequence.piece_offsets), len(sequence.input_ids)) == (2, padded_to)


def test_duplicate_ids_do_not_skew_pools(spark, vocabulary):
    rows = [(0, "a a")] * 2049 + [(None, None)] * 1024 + [(None, "a")]
    # These documents are long enough for the corpus to fill several pools.
    rows += [(doc_id, "a " * 500) for doc_id in range(1, 1000)]
    pieces = pack_documents(
        table(spark, rows, DOCS_SCHEMA), vocabulary, end_id=1
    ).collect()
    expected = Counter((doc_id, len((text or "").split()) + 1) for doc_id, text in rows)
    assert Counter((piece.doc_id, piece.doc_tokens) for piece in pieces) == expected
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert max(pool_sizes.values()) < 1.25 * POOL_DOCUMENTS


def test_many_tiny_documents_use_minimum_sequence_count(spark, vocabulary):
    rows = [(0, "a a")] * 2049 + [(None, None)] * 1024 + [(None, "a")]
    rows += [(doc_id, "a") for doc_id in range(1, 1000)]
    pieces = pack_documents(
        table(spark, rows, DOCS_SCHEMA), vocabulary, end_id=1
    ).collect()
    expected = Counter((doc_id, len((text or "").split()) + 1) for doc_id, text in rows)
    assert Counter((piece.doc_id, piece.doc_tokens) for piece in pieces) == expected
    assert len({piece.sequence_id for piece in pieces}) == 5


@pytest.mark.parametrize(("tokens", "blanks"), [(5, 0), (21, 0), (5, 700)])
def test_short_documents_stay_within_the_padding_limit(
    spark, vocabulary, tokens, blanks
):
    rows = [(doc_id, "a " * (tokens - 1) + " " * blanks) for doc_id in range(25_600)]
    pieces = (
        pack_documents(table(spark, rows, DOCS_SCHEMA), vocabulary, end_id=1)
        .drop("ids")
        .toPandas()
    )
    assert sorted(pieces.doc_id) == list(range(len(rows))) and set(pieces.length) == {
        tokens
    }
    padding_ratio = 1 - tokens * len(rows) / (2048 * pieces.sequence_id.nunique())
    assert 0 <= padding_ratio <= 0.04
    assert len({sequence_id >> 32 for sequence_id in pieces.sequence_id}) > 1


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack_documents(table(spark, [], DOCS_SCHEMA), vocabulary, end_id=1).collect()
        == []
    )
