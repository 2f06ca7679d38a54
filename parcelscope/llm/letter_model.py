"""Byte trigram frequency model for scoring the likelihood of a text in each language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.tasks import Columns, map_batches, chunk_text_batches, utf8, values
from parcelscope.llm.words import LETTERS, SPACE

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Interpolation weights for smoothing each language's model with the cross-language average
# (for names and loanwords) and a uniform distribution (for arbitrary bytes).
SHARED_WEIGHT = 0.05
UNIFORM_WEIGHT = 0.01


def language_code(tag: Column | str) -> Column:
    """Extract the primary subtag from a tag such as `pt-BR`; null for invalid tags and `und`."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class TrigramModel:
    """Log-probabilities of hashed trigrams, with one row per entry in `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's trigram count and its log-likelihood per language.

        An extra final column models unknown languages with a uniform trigram distribution.
        """
        trigrams, offsets = _hash_trigrams(texts)
        counts = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for lang_scores, log_probs in zip(scores.T, self.log_probabilities):
            lang_scores[counts > 0] = np.add.reduceat(
                log_probs.take(trigrams), offsets[:-1][counts > 0]
            )
        scores[:, -1] = -np.log(BUCKETS) * counts
        return counts, scores


def train_trigram_model(examples: DataFrame) -> TrigramModel:
    """Train a model on all `examples` (lang, text) that have a language code and contain letters.

    Tasks accumulate trigram counts in fixed-size arrays, so model size does not depend on the
    amount of text.
    """
    labelled = examples.select(
        language_code("lang").alias("lang"), utf8("text").alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds {MAX_LANGUAGES} languages at most")
    trigram_counts = (
        map_batches(labelled, _count_trigrams, "lang string, trigram int, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, lang_indices = np.unique(
        trigram_counts["lang"].to_numpy(), return_inverse=True
    )
    probs = np.zeros((len(languages), BUCKETS))
    probs[lang_indices, trigram_counts["trigram"].to_numpy()] = trigram_counts[
        "n"
    ].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    smoothed = (
        (1 - SHARED_WEIGHT - UNIFORM_WEIGHT) * probs
        + SHARED_WEIGHT * probs.sum(axis=0) / max(len(languages), 1)
        + UNIFORM_WEIGHT / BUCKETS
    )
    return TrigramModel(languages.tolist(), np.log(smoothed))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for chunk in chunk_text_batches(batches):
        labels = values(chunk, "lang")
        for lang in set(labels):
            trigrams, _ = _hash_trigrams(
                chunk["text"].filter(labels == lang).to_pylist()
            )
            counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                trigrams, minlength=BUCKETS
            )
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts)
        yield {"lang": [lang] * len(seen), "trigram": seen, "n": counts[seen]}


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    buffer = b" ".join([b"", *lowercased, b"  "]).translate(LETTERS)
    trigram_starts = np.flatnonzero(np.frombuffer(buffer, np.uint8)[1:] != SPACE)
    uint32_windows = np.ndarray(len(buffer) - 3, "<u4", buffer, strides=(1,))
    buckets = (uint32_windows & np.uint32(0xFFFFFF)) * np.uint32(
        0x9E3779B1
    ) >> 32 - BUCKET_BITS
    text_starts = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    return buckets[trigram_starts].astype(np.intp), np.searchsorted(
        trigram_starts, text_starts
    )
