"""Detect benchmark contamination in training documents by joining on winnowed fingerprints.

Each fingerprint carries a few words of context. Extending a match over that context recovers every
shared n-gram, so texts are read once and never shuffled. A fixed-size Bloom filter prunes most
document fingerprints before the join. It has no false negatives; a very large benchmark only
raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.groups import row_key, exclude_rows
from parcelscope.llm.tasks import Columns, to_list_column, map_texts
from parcelscope.llm.winnowing import Winnowing
from parcelscope.llm.words import LETTERS_AND_DIGITS, WordBatch
from parcelscope.operators.staging import broadcast_if_small, materialize

# Number of 64-bit slots in the Bloom filter (4 MB). Each fingerprint sets three bits in one slot.
FILTER_SLOTS = 1 << 19
_HASH_BIT_OFFSETS = (40, 48, 56)

_FINGERPRINT_FIELD_NAMES = ["span", "fingerprint", "position", "reach", "around"]
_FIELDS = (
    "n_words long, "
    "marks array<struct<span long, fingerprint long, position long, reach long, "
    "around array<long>>>"
)


@dataclass(frozen=True)
class FingerprintFilter:
    """Blocked Bloom filter of benchmark fingerprints, with the span lengths used for winnowing."""

    spans: list[int]
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame) -> FingerprintFilter:
        """Build the filter from fingerprints, collecting at most one row per slot to the driver."""
        one = F.lit(1).cast("long")
        bitmask = F.lit(0).cast("long")
        for offset in _HASH_BIT_OFFSETS:
            bit = F.shiftrightunsigned("fingerprint", offset).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", one, bit))
        slot = F.col("fingerprint").bitwiseAND(FILTER_SLOTS - 1).alias("slot")
        slot_masks = (
            fingerprints.groupBy(slot).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        slots = np.zeros(FILTER_SLOTS, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(
            sorted(fingerprints.agg(F.collect_set("span")).first()[0]),
            slots.view(np.uint64),
        )

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a membership mask, where False means definitely absent from the benchmark."""
        slots = self.slots[(fingerprints & np.uint64(FILTER_SLOTS - 1)).view(np.int64)]
        maybe_present = np.ones(len(fingerprints), np.uint64)
        for offset in _HASH_BIT_OFFSETS:
            maybe_present &= slots >> (
                fingerprints >> np.uint64(offset) & np.uint64(63)
            )
        return maybe_present.astype(bool)


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Compute full-text n-gram overlap of `docs` (doc_id, text) with `benchmark` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A document
    word is matched if it is part of a `window`-word n-gram from a benchmark item, or of a full
    occurrence of a shorter item. Returns one row per document: n_words, n_hit, the matched `spans`
    as word positions [start, end), the sorted `item_ids`, `contaminated` (whether at least
    `min_percent` percent of the words are matched), and `row_key`.

    Null or empty texts have no words in either input. Rows with the same id and text are
    deduplicated, and a null doc_id is treated as a regular id. Items with a null id still match
    but are omitted from `item_ids`. An empty benchmark matches nothing, and empty `docs` gives an
    empty result.
    """
    winnow_items = partial(_winnow_items, window=window)
    item_fingerprints = broadcast_if_small(
        map_texts(benchmark.select("item_id", "text"), winnow_items, _FIELDS)
        .select(
            "item_id",
            F.least("n_words", F.lit(window)).alias("needed"),
            F.inline("marks"),
        )
        .select(
            "span",
            "fingerprint",
            "item_id",
            "needed",
            F.col("around").alias("item_around"),
        )
        .distinct()
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        FingerprintFilter.of(item_fingerprints)
    )
    doc_fingerprints = materialize(
        map_texts(
            docs.select("doc_id", row_key().alias("row_key"), "text"),
            partial(_winnow_documents, known=broadcast_filter),
            _FIELDS,
        )
    )
    candidates = doc_fingerprints.select("row_key", F.inline("marks")).join(
        item_fingerprints, ["span", "fingerprint"]
    )
    matches = (
        _extend_matches(candidates)
        .groupBy("row_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    zero = F.lit(0).cast("long")
    n_hit = F.col("n_hit")
    return (
        doc_fingerprints.groupBy("row_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_words").alias("n_words"))
        .join(_with_merged_spans(matches), "row_key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.aggregate("spans", zero, lambda acc, s: acc + s["end"] - s["start"]),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
        )
        .select(
            "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated", "row_key"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    overlap = compute_benchmark_overlap(docs, benchmark, window, min_percent)
    return exclude_rows(docs, overlap.filter("contaminated"))


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend each candidate over matching context words and keep those covering a full window."""
    word_matches = F.zip_with("around", "item_around", lambda a, b: (a == b) & (a != 0))
    reach = F.col("reach").cast("int")
    span = F.col("span").cast("int")
    left_len = _count_leading_true(F.reverse(F.slice("same", 1, reach)))
    right_len = _count_leading_true(F.slice("same", reach + 1, span))
    return (
        candidates.withColumn("same", word_matches)
        .withColumns(
            {
                "start": F.col("position") - left_len,
                "end": F.col("position") + right_len,
            }
        )
        .filter(F.col("end") - F.col("start") >= F.col("needed"))
    )


def _count_leading_true(flags: Column) -> Column:
    return F.array_position(F.array_append(flags, F.lit(False)), False) - 1


def _with_merged_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping spans.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
    )
    merged = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    sorted_bounds = {
        "starts": F.array_sort("spans.start"),
        "ends": F.array_sort("spans.end"),
    }
    return matches.withColumns(sorted_bounds).select(
        "row_key", "item_ids", merged.alias("spans")
    )


def _winnow_items(texts: list[bytes], window: int) -> Columns:
    words = WordBatch.of(texts, LETTERS_AND_DIGITS)
    spans = np.clip(words.counts, 1, window)
    return _extract_fingerprints(
        words,
        set(spans.tolist()),
        lambda span, pos, _: spans[words.text_of(pos)] == span,
    )


def _winnow_documents(
    texts: list[bytes], known: Broadcast[FingerprintFilter]
) -> Columns:
    words = WordBatch.of(texts, LETTERS_AND_DIGITS)
    bloom_filter = known.value
    return _extract_fingerprints(
        words,
        bloom_filter.spans,
        lambda _, __, fingerprints: bloom_filter.passes(fingerprints),
    )


def _extract_fingerprints(
    words: WordBatch,
    spans: Iterable[int],
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Columns:
    """Return each text's word count and its fingerprints for `spans` that satisfy `predicate`."""
    hashes = words.hashes()
    row_indices = []
    structs = []
    for winnowing in map(Winnowing, spans):
        positions, fingerprints = winnowing.select(words, hashes)
        mask = predicate(winnowing.span, positions, fingerprints)
        positions, text_indices = positions[mask], words.text_of(positions[mask])
        context_hashes = winnowing.surroundings(words, hashes, positions).view(np.int64)
        columns = [
            np.full(len(positions), winnowing.span),
            fingerprints[mask].view(np.int64),
            positions - words.bounds[text_indices],
            np.full(len(positions), winnowing.reach),
            to_list_column(context_hashes),
        ]
        row_indices.append(text_indices)
        structs.append(pa.StructArray.from_arrays(columns, _FINGERPRINT_FIELD_NAMES))
    if not structs:
        return {"n_words": words.counts, "marks": [[]] * len(words.counts)}
    row_indices = np.concatenate(row_indices)
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(len(words.bounds))).astype(
        np.int32
    )
    fingerprints_by_text = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(structs).take(order)
    )
    return {"n_words": words.counts, "marks": fingerprints_by_text}
