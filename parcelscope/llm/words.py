"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

SPACE = 0x20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words up to this size use vectorized hashing in 8-byte chunks; longer ones are hashed individually.
SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


# All of these tables treat non-ASCII characters as word characters.
NOT_WHITESPACE = build_translation_table(b" \t\n\v\f\r")
LETTERS_AND_DIGITS = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
LETTERS = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


@dataclass(frozen=True)
class WordBatch:
    """A flattened batch of tokenized texts. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> WordBatch:
        """Tokenize UTF-8 texts using one of the translation tables above."""
        content = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(content, np.uint8) != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[0::2] + 1
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            content,
            starts,
            edges[1::2] - edges[0::2],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, truncated to its first `stem_bytes` bytes if given."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        chunks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        first_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunks + lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_chunks = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_chunks)
            pending = pending[remaining_bytes > 8]
        for index, start, length in zip(
            pending, self.starts[pending], lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[start : start + length]
            )
        return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into one hash for each n-gram of `length` consecutive words."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:num_ngrams] + np.uint64(length)
    for shift in range(1, length):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
