"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are tokenized and split when they exceed the sequence length. The pieces are
hash-partitioned into small pools, each packed independently. Pool assignment depends only on the
corpus, so the result is unaffected by input partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.differencing import pack_windows
from parcelscope.llm.groups import get_shuffle_partitions
from parcelscope.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    values,
)
from parcelscope.llm.tokenization import ID_BYTES, ids_to_bytes, load_encoder
from parcelscope.operators.staging import broadcast_if_small

# Target pool size in documents or bytes of text, whichever is reached first. Pools may be larger
# to keep padding within the limit.
POOL_DOCUMENTS = 512
POOL_BYTES = 4 * 1024 * 1024
# Upper estimate of bytes per token for typical text.
TOKEN_BYTES = 6

PIECE_FIELDS = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.04,
) -> DataFrame:
    """Pack each token of `docs` (doc_id, text) once into sequences of at most `capacity` tokens.

    `end_id` is appended to each document. Each output row is a piece: `length` of the document's
    `doc_tokens` tokens, taken from `start` and placed at `offset` in `sequence_id`. `ids` stores
    them as little-endian 32-bit integers. A document that fits in a sequence is split only if its
    pool would otherwise exceed `max_padding`. `tokenizer_path` must be readable by executors.

    Each pool rounds up to whole sequences, so pools average at least `capacity / max_padding`
    tokens. A smaller corpus, or a `max_padding` of zero, uses one pool. A pool must fit in a task.

    Null or empty texts encode to just `end_id`. All rows are packed, including duplicates and rows
    with a null id. Ties in length are broken by id. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokenize = partial(
        map_texts,
        work=partial(_tokenize, path=tokenizer_path, end_id=end_id, capacity=capacity),
        fields="doc_tokens long, pieces array<binary>",
        portion_bytes=BATCH_BYTES,
    )
    n_pools = _choose_pool_count(texts, tokenize, capacity, max_padding)
    pieces = (
        tokenize(_with_distribution_key(texts))
        .select(
            "doc_id",
            "identity",
            "doc_tokens",
            F.posexplode("pieces").alias("number", "ids"),
        )
        .select(
            F.pmod(F.xxhash64("identity", "number"), F.lit(n_pools)).alias("pool"),
            "doc_id",
            (F.col("number").cast("long") * capacity).alias("start"),
            "doc_tokens",
            "ids",
        )
    )
    pack_pool = partial(_pack_pool, capacity=capacity, max_padding=max_padding)
    return map_groups(pieces, ["pool"], pack_pool, PIECE_FIELDS)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one training-ready row per sequence.

    `input_ids` is padded to `capacity` unless `n_tokens` is a power of two, which can be batched
    without padding. `piece_offsets` marks the boundaries where attention must reset.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = [
                np.frombuffer(b"".join(ids), "<i4") for ids in batch["ids"].to_pylist()
            ]
            pad_sizes = [
                0 if len(row).bit_count() == 1 else capacity - len(row) for row in rows
            ]
            yield {
                "sequence_id": batch["sequence_id"],
                "n_tokens": [len(row) for row in rows],
                "piece_offsets": batch["offset"],
                "input_ids": [
                    np.pad(row, (0, n), constant_values=pad_id)
                    for row, n in zip(rows, pad_sizes)
                ],
            }

    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return map_batches(
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", "pieces.offset", "pieces.ids"),
        pad_sequences,
        "sequence_id long, n_tokens long, piece_offsets array<long>, input_ids array<int>",
    )


def _choose_pool_count(
    texts: DataFrame,
    tokenize: Callable[[DataFrame], DataFrame],
    capacity: int,
    max_padding: float,
) -> int:
    """Return the pool count, capped so that one unused sequence per pool is within `max_padding`.

    A sample usually has enough tokens to confirm the target count. Otherwise the full corpus is
    counted, so the result does not depend on the sample.
    """
    n_rows, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_pools = max(-(-n_rows // POOL_DOCUMENTS), -(-(total_bytes or 0) // POOL_BYTES))
    if n_pools <= 1 or max_padding <= 0:
        return 1
    min_pool_tokens = math.ceil(capacity / max_padding)
    fraction = n_pools * min_pool_tokens * TOKEN_BYTES / (total_bytes or 1)
    for sample in [texts.sample(fraction, seed=0), texts] if fraction < 1 else [texts]:
        n_tokens = tokenize(sample).agg(F.sum("doc_tokens")).first()[0] or 0
        if n_tokens >= n_pools * min_pool_tokens:
            return n_pools
    return max(1, n_tokens // min_pool_tokens)


def _with_distribution_key(texts: DataFrame) -> DataFrame:
    """Add an `identity` distribution key, salted so that duplicate ids do not skew a pool.

    Identical rows are counted and then exploded again with a copy number each. Unlike a row's
    position, that number is deterministic across task retries.
    """
    id_counts = texts.groupBy(F.col("doc_id").alias("repeated_id")).count()
    duplicate_ids = broadcast_if_small(
        id_counts.filter(F.col("count") > 1).select("repeated_id")
    )
    keyed = texts.withColumn("identity", F.xxhash64("doc_id"))
    if duplicate_ids.isEmpty():
        return keyed
    join_condition = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    block_starts = F.sequence(F.lit(1), "count", F.lit(POOL_DOCUMENTS))
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + POOL_DOCUMENTS - 1, "count")
    )
    salted = (
        texts.join(duplicate_ids, join_condition, "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn("first", F.explode(block_starts))
        .repartition(
            get_shuffle_partitions(texts), F.xxhash64("doc_id", "text", "first")
        )
        .withColumn("copy", F.explode(copy_numbers))
        .select(
            "doc_id", "text", F.xxhash64("doc_id", "text", "copy").alias("identity")
        )
    )
    return keyed.join(duplicate_ids, join_condition, "left_anti").union(salted)


def _tokenize(texts: list[bytes], path: str, end_id: int, capacity: int) -> Columns:
    encode = load_encoder(path)
    end_token = ids_to_bytes([end_id])
    step = capacity * ID_BYTES
    encoded = [ids + end_token for ids in encode(texts)]
    return {
        "doc_tokens": [len(ids) // ID_BYTES for ids in encoded],
        "pieces": [
            [ids[i : i + step] for i in range(0, len(ids), step)] for ids in encoded
        ],
    }


def _pack_pool(
    pool: pa.RecordBatch, capacity: int, max_padding: float
) -> Iterator[Columns]:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids = pool["ids"].to_pylist()
    layout = _compute_layout(
        [len(piece) // ID_BYTES for piece in ids], capacity, max_padding
    )
    rows, starts, lengths, windows, offsets = np.array(layout, np.int64).T
    yield {
        "doc_id": pool["doc_id"].take(rows),
        "start": values(pool, "start")[rows] + starts,
        "length": lengths,
        "doc_tokens": pool["doc_tokens"].take(rows),
        "sequence_id": (pool["pool"][0].as_py() << 32) + windows,
        "offset": offsets,
        "ids": [
            ids[row][start * ID_BYTES : (start + length) * ID_BYTES]
            for row, start, length, _, _ in layout
        ],
    }


def _compute_layout(
    lengths: list[int], capacity: int, max_padding: float
) -> list[tuple[int, ...]]:
    """Return (piece index, start in piece, length, window, offset) for each part of each piece."""
    total_tokens, max_length = sum(lengths), capacity
    max_windows = max(
        -(-total_tokens // capacity), total_tokens / capacity / (1 - max_padding)
    )
    while True:
        parts = [
            (row, start, min(max_length, length - start))
            for row, length in enumerate(lengths)
            if length < capacity
            for start in range(0, length, max_length)
        ]
        packed = pack_windows([length for _, _, length in parts], capacity)
        windows = [[parts[i] for i in sorted(window)] for window in packed]
        windows += [
            [(row, 0, capacity)] for row, size in enumerate(lengths) if size == capacity
        ]
        if len(windows) <= max_windows:
            break
        max_length //= 2

    layout = []
    for window_idx, window in enumerate(windows):
        offset = 0
        for row, start, length in window:
            layout.append((row, start, length, window_idx, offset))
            offset += length
    return layout
