"""Segment concatenated names into words using Viterbi search over a unigram model."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.groups import skew_safe_join, compact_key
from parcelscope.llm.tasks import Columns, map_batches, chunk_text_batches, utf8
from parcelscope.llm.words import LETTERS
from parcelscope.operators.staging import broadcast_if_small, materialize

MAX_WORD_LENGTH = 24
# Minimum unigram probability assigned to an explicitly listed word.
LISTED_WORD_SHARE = 1e-4
# An out-of-vocabulary word costs log(UNKNOWN_WORD_PENALTY), plus a per-letter cost that assumes
# uniformly distributed letters. It therefore stays unsplit unless known words cover much of it.
UNKNOWN_WORD_PENALTY = 1e4
UNKNOWN_LETTER_COST = math.log(26)

_WORD_COUNT_CHUNK_BYTES = 8 * 1024 * 1024
_SUBSTRING_BATCH_ROWS = 32_768


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model that maps each known word to its cost (negative log probability)."""

    costs: Mapping[str, float]

    def segment(self, name: str) -> list[str]:
        """Return the minimum-cost split of `name` into known and unknown words, in linear time."""
        best = [(0.0, 0)]
        best_unknown = (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(
                best_unknown, (best[-1][0] + math.log(UNKNOWN_WORD_PENALTY), end - 1)
            )
            best_unknown = (cost + UNKNOWN_LETTER_COST, start)
            best_known = min(
                (best[start][0] + self.costs.get(name[start:end], math.inf), start)
                for start in range(max(end - MAX_WORD_LENGTH, 0), end)
            )
            best.append(min(best_known, best_unknown))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def compute_unigram_costs(texts: DataFrame, listed: Iterable[str] = ()) -> DataFrame:
    """Compute the `cost` of each `word` in `listed` or in any `text`, with no frequency cutoff."""
    lowercased = texts.select(F.lower("text").alias("text")).select(
        utf8("text").alias("text")
    )
    counts = materialize(
        map_batches(lowercased, _count_words, "word string, n long")
        .filter(F.length("word").between(1, MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    total = counts.agg(F.sum("n")).first()[0] or 1
    listed_words = F.lit(list(listed)).cast("array<string>")
    is_listed = F.array_contains(listed_words, F.col("word"))
    probs = counts.select("word", (F.col("n") / total).alias("share"))
    min_probs = texts.sparkSession.range(1, numPartitions=1).select(
        F.explode(listed_words), F.lit(LISTED_WORD_SHARE)
    )
    listed_probs = (
        probs.filter(is_listed).union(min_probs).groupBy("word").agg(F.max("share"))
    )
    probs = probs.filter(~is_listed).union(materialize(listed_probs.coalesce(1)))
    return probs.select("word", (-F.log("share")).alias("cost"))


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words` using a `unigrams` table (word, cost) of any size.

    Segmentation depends only on the words that occur in a name, so each name is joined only to its
    matching unigrams.
    """
    keyed = materialize(
        names.select("name").distinct().withColumn("key", compact_key(F.col("name")))
    )
    substrings = map_batches(keyed, _generate_substrings, "key string, word string")
    candidate_words = broadcast_if_small(substrings.select("word").distinct())
    costs_by_key = (
        skew_safe_join(
            substrings, unigrams.join(candidate_words, "word", "left_semi"), "word"
        )
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "cost"))).alias("costs"))
    )
    names_with_costs = keyed.join(costs_by_key, "key", "left").select("name", "costs")
    return map_batches(
        names_with_costs, _segment_batches, "name string, words array<string>"
    )


def _generate_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pairs = (
        (key, name[start:end])
        for batch in batches
        for key, name in zip(batch["key"].to_pylist(), batch["name"].to_pylist())
        for end in range(1, len(name) + 1)
        for start in range(max(end - MAX_WORD_LENGTH, 0), end)
    )
    while chunk := dict.fromkeys(islice(pairs, _SUBSTRING_BATCH_ROWS)):
        keys, words = zip(*chunk)
        yield {"key": keys, "word": words}


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = zip(batch["name"].to_pylist(), batch["costs"].to_pylist())
        words = [UnigramModel(dict(costs or ())).segment(name) for name, costs in rows]
        yield {"name": batch["name"], "words": words}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches, _WORD_COUNT_CHUNK_BYTES):
        letters = b" ".join(chunk["text"].to_pylist()).translate(LETTERS)
        words = pc.ascii_split_whitespace(
            pa.array([letters.decode(errors="replace")])
        ).flatten()
        word_counts = pc.value_counts(words)
        yield {"word": word_counts.field("values"), "n": word_counts.field("counts")}
