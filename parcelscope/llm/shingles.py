"""Shingle sets and their MinHash signatures, computed inside a task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import xxhash

from parcelscope.llm.tasks import Columns
from parcelscope.llm.words import NOT_WHITESPACE, WordBatch, hash_ngrams, mix64

MINHASH_VALUE_BYTES = 2
SKETCH_FIELDS = "n_shingles long, set_digest binary, signature binary"

# Signatures are dismissed only this many standard deviations below the threshold.
SIGNATURE_MATCH_TOLERANCE = 5
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near copies, and how such texts are found.

    Texts are near copies if their sets of `shingle_words` consecutive words have a Jaccard
    similarity of at least `threshold`. A pair of similarity s shares no band with probability
    (1 - s ** band_rows) ** bands: five in a million at 0.8, and under 1e-13 at 0.9. Chance
    meetings grow with the corpus; more `band_rows` curb them, and more `bands` make up for that.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(f"no documents can be compared with {self}")

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
        words = WordBatch.of(texts, NOT_WHITESPACE)
        hashes = words.hashes()
        grams = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for first, end in pairwise(words.bounds.tolist()):
            if end - first < self.shingle_words:
                sets.append(hash_ngrams(hashes[first:end], max(end - first, 1)))
            else:
                ordered = np.sort(grams[first : end - self.shingle_words + 1])
                sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        return sets

    def sketch(self, texts: Sequence[bytes]) -> Columns:
        """The `SKETCH_FIELDS` of texts. Equal digests mean equal sets."""
        sets = self.shingle_sets(texts)
        seeds = mix64(
            np.arange(2 * self.minima, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        factors, addends = seeds.reshape(2, -1)
        minima = np.full((len(sets), self.minima), np.iinfo(np.uint64).max, np.uint64)
        for least, shingles in zip(minima, sets):
            # Multiply-add modulo 2 ** 64 is strongly universal in its high bits for 32-bit keys.
            keys = shingles[:, None] >> np.uint64(32)
            for at in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = keys[at : at + _SHINGLE_BATCH_SIZE] * factors
                hashed += addends
                np.minimum(least, hashed.min(axis=0), out=least)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "signature": [row.tobytes() for row in mix64(minima).astype("<u2")],
        }

    def signature_matrix(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Stored signatures as one row each."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.minima)

    def may_be_near(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether signatures, along the last axis, agree enough to be worth an exact test."""
        deviation = math.sqrt(self.minima * self.threshold * (1 - self.threshold))
        agreement = (first == second).sum(axis=-1, dtype=np.uint16)
        return (
            agreement
            >= self.minima * self.threshold - SIGNATURE_MATCH_TOLERANCE * deviation
        )

    def are_near(self, first: np.ndarray, second: np.ndarray) -> bool:
        """The exact test on two shingle sets, in whole numbers."""
        both = np.sort(np.concatenate([first, second]))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return shared > 0 and shared >= Fraction(str(self.threshold)) * (
            len(both) - shared
        )
