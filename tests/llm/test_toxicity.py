"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are invented words."""

import random

import numpy as np
import pytest

from parcelscope.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import DOCS_SCHEMA, table, make_words

INSULTS = ["zorkhead", "yuvvit", "wuzzle", "quixtard"]
VOCABULARY = make_words(500, 0)


def make_sentence(rng, is_toxic):
    words = (
        rng.choices(VOCABULARY, k=rng.randint(5, 80)) + [rng.choice(INSULTS)] * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module", params=[0.15, 0.2, 0.25], ids=["low", "true", "high"])
def model(request, spark):
    """Train on disjoint positive and unlabelled sets, with a class prior at or near the true 0.2."""
    rng = random.Random(1)
    positives = [(doc_id, make_sentence(rng, True)) for doc_id in range(200)]
    unlabelled = [
        (doc_id, make_sentence(rng, doc_id % 5 == 0)) for doc_id in range(3000)
    ]
    unlabelled += [(None, None), (None, "")]
    training_dfs = (
        table(spark, rows, DOCS_SCHEMA, clashing=True)
        for rows in (positives, unlabelled)
    )
    return train_toxicity(*training_dfs, prior=request.param, max_unlabelled=2000)


def test_classifies_unseen_texts_without_labelled_negatives(model):
    rng = random.Random(2)
    is_toxic = np.arange(1000) % 5 == 0
    flagged = (
        model.probabilities([make_sentence(rng, int(x)).encode() for x in is_toxic])
        >= 0.3
    )
    assert flagged[is_toxic].mean() > 0.97 and flagged[~is_toxic].mean() < 0.03


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "fine " * 200_000 + "ZORKHEAD!"),
        (3, "fine"),
        (3, "fine"),
    ]
    docs = table(spark, [*rows, (None, "fine")], DOCS_SCHEMA, clashing=True)
    scores = [
        row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]
    assert scores.pop(3) > 0.5
    assert len(scores) == 5 and len(set(scores)) == 1 and 0 <= scores[0] < 0.3


def test_score_falls_back_to_prior_without_training_data(spark):
    docs = table(spark, [(1, "anything")], DOCS_SCHEMA)
    untrained = train_toxicity(docs.limit(0), docs.limit(0), prior=0.1)
    assert score_toxicity(docs, untrained).first().score == pytest.approx(0.1)
    assert score_toxicity(docs.limit(0), untrained).collect() == []
