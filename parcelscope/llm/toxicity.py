"""Score toxicity with a classifier trained on confirmed toxic texts and unlabelled texts.

Moderation provides confirmed positives but no confirmed negatives, so the model is trained with
positive-unlabelled (PU) learning, which needs only the class prior (the fraction of toxic texts).
Features are binary indicators of the words and word prefixes in a text, so a toxic term carries the
same weight regardless of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.pu_learning import SparseExamples, fit_classifier, sigmoid
from parcelscope.llm.sampling import hash_sample
from parcelscope.llm.tasks import Columns, map_texts
from parcelscope.llm.words import LETTERS_AND_DIGITS, WordBatch
from parcelscope.operators.staging import materialize

# A term is a whole word or its first four or seven bytes.
TERM_BYTES = (None, 4, 7)
# Minimum log-likelihood ratio for a term to count as overrepresented among the positives.
MIN_EVIDENCE = 4.0
# L1 regularization strength, as a fraction of the loss from missing one positive example.
L1_PENALTY = 0.1

_PREFILTER_SHIFT = np.uint64(44)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over sorted term hashes, with one weight per term followed by the bias."""

    terms: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        return sigmoid(_build_term_matrix(texts, self.terms).margins(self.weights))


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train on two DataFrames (doc_id, text), where `prior` is the toxic fraction of `unlabelled`.

    The inputs are downsampled to about `max_positives` and `max_unlabelled` rows; `doc_id` is used
    only for sampling. Spark selects the `max_terms` most discriminative terms, and only their
    occurrences are collected to the driver for fitting. Duplicate rows count once. If either input
    is empty, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share from 0 to 1, not {prior}")

    def downsample(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        sampled = hash_sample(
            df.select("doc_id", "text"), ["doc_id", "text"], size, df.count()
        )
        return sampled.select(F.lit(is_positive).alias("confirmed"), "text")

    sample = materialize(
        downsample(positives, max_positives, True).union(
            downsample(unlabelled, max_unlabelled, False)
        )
    )
    terms = _select_discriminative_terms(sample, prior, max_terms)
    encoded = map_texts(
        sample, partial(_encode_term_indices, terms=terms), "terms array<int>"
    ).toArrow()
    x_positive = _to_sparse_examples(encoded["terms"].filter(encoded["confirmed"]))
    x_unlabelled = _to_sparse_examples(
        encoded["terms"].filter(pc.invert(encoded["confirmed"]))
    )
    penalty = L1_PENALTY * prior / max(x_positive.count, 1)
    return ToxicityModel(
        terms, fit_classifier(x_positive, x_unlabelled, len(terms), prior, penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute a `score` from 0 to 1 for each row of `docs` (doc_id, text) using only its full text.

    Null or empty text gets the model's lowest score. Duplicate rows and null ids are scored like
    any other row, and identical texts get identical scores. Empty input produces an empty result.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: {"score": model.probabilities(texts)},
        "score double",
    )


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> np.ndarray:
    """Select the terms most significantly overrepresented in positive versus unlabelled texts."""
    confirmed = F.col("confirmed")
    counts = [
        F.count_if(confirmed).alias("positives"),
        F.count_if(~confirmed).alias("unlabelled"),
    ]
    n_positives, n_unlabelled = sample.agg(*counts).first()
    observed = F.col("positives") / max(n_positives, 1)
    # Positives within the unlabelled set put a lower bound of `prior * observed` on a term's rate.
    expected = F.greatest(
        (F.col("unlabelled") + 1) / (n_unlabelled + 2), prior * observed
    )
    divergence = _divergence(observed, expected) + _divergence(
        1 - observed, 1 - expected
    )
    log_likelihood_ratio = n_positives * divergence
    top_terms = (
        map_texts(sample, _extract_distinct_terms, "terms array<long>")
        .select("confirmed", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
        .filter((observed > expected) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _divergence(observed: Column, expected: Column) -> Column:
    return F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))


def _extract_distinct_terms(texts: list[bytes]) -> Columns:
    words = WordBatch.of(texts, LETTERS_AND_DIGITS)
    terms = np.stack([words.hashes(size) for size in TERM_BYTES], axis=1).view(np.int64)
    return {
        "terms": [np.unique(terms[start:end]) for start, end in pairwise(words.bounds)]
    }


def _build_term_matrix(texts: Sequence[bytes], terms: np.ndarray) -> SparseExamples:
    """Build a sparse binary document-term matrix over the sorted `terms`."""
    words = WordBatch.of(texts, LETTERS_AND_DIGITS)
    prefilter = np.zeros(1 << 64 - int(_PREFILTER_SHIFT), bool)
    prefilter[terms >> _PREFILTER_SHIFT] = True
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    term_matrix = np.zeros((len(texts), len(terms)), bool)
    for size in TERM_BYTES:
        hashes = words.hashes(size)
        candidates = np.flatnonzero(
            prefilter[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
        )
        term_indices = np.minimum(
            np.searchsorted(terms, hashes[candidates]), len(terms) - 1
        )
        is_match = terms[term_indices] == hashes[candidates]
        term_matrix[text_indices[candidates[is_match]], term_indices[is_match]] = True
    return SparseExamples(*np.nonzero(term_matrix), len(texts))


def _encode_term_indices(texts: list[bytes], terms: np.ndarray) -> Columns:
    term_matrix = _build_term_matrix(texts, terms)
    offsets = np.searchsorted(term_matrix.rows, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return {
        "terms": pa.ListArray.from_arrays(
            offsets, term_matrix.features.astype(np.int32)
        )
    }


def _to_sparse_examples(term_indices: pa.ChunkedArray) -> SparseExamples:
    list_array = term_indices.combine_chunks()
    features = list_array.flatten().to_numpy().astype(np.int64)
    return SparseExamples(
        pc.list_parent_indices(list_array).to_numpy(), features, len(list_array)
    )
