"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re

import pytest

from parcelscope.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from parcelscope.llm.winnowing import Winnowing
from parcelscope.llm.words import LETTERS_AND_DIGITS, WordBatch
from parcelscope.operators.staging import BROADCAST_LIMIT_SETTING
from tests.llm.support import DOCS_SCHEMA, make_text, table
from tests.support import settings

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("vocabulary", "broadcast_limit"), [(2, "-1"), (300, "1000000")]
)
def test_overlap_matches_brute_force(spark, vocabulary, broadcast_limit):
    rng = random.Random(vocabulary)

    def random_words(count):
        return [f"wé{rng.randrange(vocabulary)}" for _ in range(count)]

    passages = [random_words(count) for count in [*range(1, 16), 30, 60, 200]] + [
        ["same"] * 20
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [(90, None), (91, "?!"), (None, items[14][1]), items[15]]
    texts = [None, "", "same " * 300, f"{make_text(20_000, 1)} {items[15][1]}"]
    for _ in range(250):
        words = []
        for passage in rng.sample(passages, 3):
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            words += passage[start : start + rng.choice([12, 13, 14, 40])]
            words += random_words(rng.randrange(3))
        texts.append(
            rng.choice([" ", ", ", "\n"]).join(words).replace("w", rng.choice("wW"))
        )

    docs = table(spark, enumerate(texts), DOCS_SCHEMA, clashing=True)
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        rows = compute_benchmark_overlap(
            docs, table(spark, items, ITEMS_SCHEMA, clashing=True)
        ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_overlap(
            texts[row.doc_id], items
        )
        assert row.n_hit == len(hit_positions)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = make_text(13, 0)
    rows = [
        (1, f"{item} {make_text(247, 1)}"),
        (2, f"{item} {make_text(248, 1)}"),
        (2, item),
        (None, item),
    ]
    rows += [(3, None), (4, "clean"), (4, "clean"), (None, "clean")]
    docs = table(spark, rows, DOCS_SCHEMA, clashing=True)
    clean_docs = drop_contaminated(docs, table(spark, [(0, item)], ITEMS_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in clean_docs.collect()) == [0, 2, 3, 4, 4]


def test_handles_empty_corpus_or_benchmark(spark):
    docs = table(spark, [(1, "a b")], DOCS_SCHEMA)
    items = table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert compute_benchmark_overlap(docs.limit(0), items).collect() == []
    assert compute_benchmark_overlap(docs, items.limit(0)).first()[:6] == (
        1,
        2,
        0,
        [],
        [],
        False,
    )


def test_winnowing_density_is_two_sevenths():
    batch = WordBatch.of([make_text(20_000, 0).encode()], LETTERS_AND_DIGITS)
    positions, _ = Winnowing(13).select(batch, batch.hashes())
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)
