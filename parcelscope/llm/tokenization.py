"""Turning texts into token ids with a `tokenizers` file, inside a task."""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
WORD_CACHE_SIZE = 170_000

# The text preparation of word-level BPE vocabularies. Under it no token spans white space, or the
# step from a letter to punctuation, so words can be encoded one by one with the same result.
WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 and basic Cyrillic letters, which that preparation treats alike in any context.
PLAIN_LETTERS = [
    chr(code) for code in (*range(0x100), *range(0x400, 0x460)) if chr(code).isalpha()
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Callable[[Sequence[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their `id_bytes`, kept for the life of the worker."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_word_level(tokenizer):
        return WordEncoder(tokenizer).encode
    return lambda texts: [
        _encode(tokenizer, text.decode(errors="replace")) for text in texts
    ]


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _is_word_level(tokenizer: Tokenizer) -> bool:
    setup = json.loads(tokenizer.to_str())
    return (
        (setup["normalizer"] or {}).get("normalizers") == WORD_LEVEL_NORMALIZERS
        and (setup["pre_tokenizer"] or {}).get("pretokenizers")
        == WORD_LEVEL_PRE_TOKENIZERS
        and not setup["model"].get("dropout")
        and all(
            token["content"][0] in string.punctuation
            and len(token["content"].split()) == 1
            for token in setup["added_tokens"]
        )
    )


class WordEncoder:
    """Encodes texts word by word and remembers the words that recur."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._remembered: dict[bytes, bytes] = {}
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._prepared = {
            ord(x): pre_tokenize(normalize(x))[0][0] for x in PLAIN_LETTERS
        }
        self._is_plain = frozenset(PLAIN_LETTERS).issuperset
        self._punctuation = lru_cache(maxsize=4096)(partial(_encode, tokenizer))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The `id_bytes` of UTF-8 texts. Only their distinct words pass through Python."""
        unvalidated = pa.array(texts, pa.large_binary()).view(pa.large_string())
        split = pc.ascii_split_whitespace(unvalidated)
        words = split.flatten().view(pa.large_binary()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._ids_of, distinct))
        recurring = np.flatnonzero(np.bincount(words.indices.to_numpy()) > 1).tolist()
        if len(self._remembered) + len(recurring) > WORD_CACHE_SIZE:
            self._remembered.clear()
        self._remembered.update((distinct[word], encoded[word]) for word in recurring)
        _, offsets, ids = (
            pa.array(encoded, pa.large_binary()).take(words.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()]
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds.tolist())]

    def _ids_of(self, word: bytes) -> bytes:
        if (ids := self._remembered.get(word)) is not None:
            return ids
        text = word.decode(errors="replace")
        stem = text.rstrip(string.punctuation)
        if not (stem and self._is_plain(stem)):
            return _encode(self._tokenizer, text)
        if stem != text:
            return self._ids_of(stem.encode()) + self._punctuation(text[len(stem) :])
        return ids_to_bytes(
            [token.id for token in self._merge(stem.translate(self._prepared))]
        )
