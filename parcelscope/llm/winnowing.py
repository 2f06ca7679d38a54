"""Winnowing (Schleimer et al., 2003): sparse k-gram fingerprints that detect long shared spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelscope.llm.words import WordBatch, hash_ngrams


@dataclass(frozen=True)
class Winnowing:
    """Fingerprint selector: texts that share `span` consecutive words share a fingerprint there."""

    span: int

    @property
    def gram_words(self) -> int:
        """The n-gram length. Longer means fewer chance matches, shorter means fewer fingerprints."""
        return min(self.span, max(4, round(0.6 * self.span)))

    @property
    def reach(self) -> int:
        """The maximum number of words a span can extend past its fingerprint on either side."""
        return self.span - self.gram_words

    def select(
        self, words: WordBatch, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the minimum-hash n-grams in each `span`-word window.

        All ties are kept, so each window's selection depends only on its own contents.
        """
        ngram_hashes = hash_ngrams(hashes, self.gram_words)
        num_windows = max(len(ngram_hashes) - self.reach, 0)
        shifted_views = [
            ngram_hashes[shift : shift + num_windows] for shift in range(self.reach + 1)
        ]
        min_hashes = shifted_views[0].copy()
        for view in shifted_views[1:]:
            np.minimum(min_hashes, view, out=min_hashes)
        within_one_text = np.ones(num_windows, bool)
        boundary_windows = (words.bounds[:, None] - np.arange(1, self.span)).ravel()
        within_one_text[
            boundary_windows[(boundary_windows >= 0) & (boundary_windows < num_windows)]
        ] = False
        is_selected = np.zeros(len(ngram_hashes), bool)
        for shift, view in enumerate(shifted_views):
            is_selected[shift : shift + num_windows] |= (
                view == min_hashes
            ) & within_one_text
        positions = np.flatnonzero(is_selected)
        return positions, ngram_hashes[positions]

    def surroundings(
        self, words: WordBatch, hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's word hashes with `reach` words of context on both sides.

        Positions outside the n-gram's text are zero-padded.
        """
        text_indices = words.text_of(positions)
        context = positions[:, None] + np.arange(-self.reach, self.span)
        in_bounds = (context >= words.bounds[text_indices, None]) & (
            context < words.bounds[text_indices + 1, None]
        )
        return np.where(
            in_bounds, hashes[np.where(in_bounds, context, 0)], np.uint64(0)
        )
