"""URL filtering with allow/block rules and a fallback token classifier.

Hostnames often concatenate words, as in `bestonlinecasino`. A unigram model segments them, and
multinomial naive Bayes then scores the host and path tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelscope.llm.groups import skew_safe_join, compact_key
from parcelscope.llm.markup import extract_host, extract_path
from parcelscope.llm.segmentation import segment_names
from parcelscope.llm.tasks import Columns, batch_to_columns, map_batches
from parcelscope.operators.staging import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"

# Keywords typical of gambling, adult, pharmacy, piracy and spam sites. They act as a prior for
# the classifier, which enough labelled URLs can outweigh.
UNWANTED_WORDS = (
    "ads adult bet bets betting casino cialis clickbait escort gambling jackpot keygen lottery "
    "malware payday phishing pills poker popup porn roulette slots spam viagra warez xxx"
).split()
# Pseudocount added to the blocked class for each unwanted word.
UNWANTED_WORD_COUNT = 1000

_LETTER_RUN = re.compile(r"[^\W\d_]+")
_ESCAPE = re.compile(r"%[0-9a-f]{2}")


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, with `path` matched as a prefix."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule says {ALLOW} or {BLOCK}, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlClassifier:
    """A model of the log-odds of blocking a URL: a bias plus a weight per token occurrence.

    `weights` (token, weight) has a row for every token in the training URLs.
    """

    unigrams: DataFrame
    bias: float
    weights: DataFrame


def apply_rules(pages: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Return the host, path, matching `rule` and `ruling` for `pages` (page_id, url).

    The rule with the longest combined host and path wins. Ties go to the longer host, then to
    block rules. A list of rules compiles to one expression. A blocklist of any size can be passed
    as a DataFrame (verdict, host, path), where a null path is treated as empty and rows without
    a host or a valid verdict are ignored.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    if isinstance(rules, DataFrame):
        with_rules = urls.join(
            _find_best_matching_rules(urls, rules), ["host", "path"], "left"
        )
        return with_rules.select(*urls.columns, "rule", "ruling")
    host, path = F.col("host"), F.col("path")
    ranked_rules = sorted(
        rules,
        key=lambda x: (len(x.host + x.path), len(x.host), x.verdict),
        reverse=True,
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in ranked_rules
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `ruling` for each distinct host and path with a match.

    Each path is truncated to every prefix length used by its domain's rules and then equi-joined.
    This avoids a cross product between a large site's pages and all of that site's rules.
    """
    valid_rules = broadcast_if_small(
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            F.col("host").alias("domain"), F.coalesce("path", F.lit("")).alias("start")
        )
        .agg(F.max("verdict").alias("ruling"))
    )
    prefix_lengths = broadcast_if_small(
        valid_rules.select("domain", F.length("start").alias("cut")).distinct()
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    precedence = F.struct(F.length("rule"), F.length("domain"), "ruling", "rule")
    return broadcast_if_small(
        urls.withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
        .join(prefix_lengths, "domain")
        .withColumn("start", F.left("path", "cut"))
        .join(valid_rules, ["domain", "start"])
        .withColumn("rule", F.concat("domain", "start"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.ruling")
    )


def train_url_classifier(
    labelled_urls: DataFrame,
    unigrams: DataFrame,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> UrlClassifier:
    """Train a naive Bayes classifier on the tokens of `labelled_urls` (host, path, ruling).

    A URL without a ruling is labelled blocked if it contains any of the `unwanted_words` and
    allowed otherwise, so the model also learns co-occurring words. Uses add-one smoothing and
    keeps every token regardless of frequency. With no training data, only unwanted words block.
    """
    unwanted_tokens = [
        f"{part}:{word}" for part in ("host", "path") for word in unwanted_words
    ]
    weak_label = F.when(
        F.exists("tokens", lambda x: x.isin(unwanted_tokens)), BLOCK
    ).otherwise(ALLOW)
    with_runs = _with_letter_runs(labelled_urls.select("host", "path", "ruling"))
    tokenized = skew_safe_join(
        with_runs.drop("runs"), _tokenize_urls(with_runs, unigrams), "spelling"
    )
    examples = materialize(
        tokenized.select(F.coalesce("ruling", weak_label).alias("ruling"), "tokens")
    )
    count_exprs = [
        F.count_if(F.col("ruling") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    num_allowed, num_blocked = examples.agg(*count_exprs).first()
    by_token = examples.select("ruling", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    token_counts = materialize(by_token.agg(*count_exprs))
    # Reserve one extra count for out-of-vocabulary tokens.
    totals = token_counts.agg(F.sum(F.col(ALLOW) + 1), F.sum(F.col(BLOCK) + 1)).first()
    allow_total, block_total = ((total or 0) + 1 for total in totals)
    pseudocounts = labelled_urls.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(unwanted_tokens).cast("array<string>")),
        F.lit(0),
        F.lit(UNWANTED_WORD_COUNT),
    )
    weight = F.log((F.sum(BLOCK) + 1) / block_total) - F.log(
        (F.sum(ALLOW) + 1) / allow_total
    )
    weights = materialize(
        token_counts.union(pseudocounts).groupBy("token").agg(weight.alias("weight"))
    )
    return UrlClassifier(
        unigrams, math.log((num_blocked + 1) / (num_allowed + 1)), weights
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] | DataFrame, classifier: UrlClassifier
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) as allowed or blocked.

    Returns page_id, host, path, rule, verdict, block_probability and tokens. A matching rule
    overrides the classifier, which allows a URL at even odds. A URL that is null or lacks `://`
    has an empty host and path and is scored with the classifier's prior. URLs are never
    truncated. Duplicate rows and null IDs are classified like any other row.
    """
    prediction = F.when(F.col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    return _score_urls(apply_rules(pages, rules), classifier).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruling", prediction).alias("verdict"),
        (0.5 + 0.5 * F.tanh(F.col("log_odds") / 2)).alias("block_probability"),
        "tokens",
    )


def _score_urls(urls: DataFrame, classifier: UrlClassifier) -> DataFrame:
    """Add the `tokens` and `log_odds` columns for each host and path."""
    with_runs = _with_letter_runs(urls)
    tokens = materialize(_tokenize_urls(with_runs, classifier.unigrams))
    occurrences = tokens.select("spelling", F.explode("tokens").alias("token"))
    # Sum in sorted order so the floating-point result does not depend on partitioning.
    weight_sum = F.aggregate(
        F.sort_array(F.collect_list("weight")), F.lit(0.0), lambda acc, x: acc + x
    )
    weighted_tokens = skew_safe_join(occurrences, classifier.weights, "token")
    weight_sums = weighted_tokens.groupBy("spelling").agg(weight_sum.alias("evidence"))
    log_odds = (classifier.bias + F.coalesce("evidence", F.lit(0.0))).alias("log_odds")
    scores = tokens.join(weight_sums, "spelling", "left").select(
        "spelling", "tokens", log_odds
    )
    return skew_safe_join(with_runs.drop("runs"), scores, "spelling")


def _with_letter_runs(urls: DataFrame) -> DataFrame:
    """Add the letter `runs` (e.g. `host:mysite path:en`) and their join key, `spelling`."""

    def extract_runs(part: str, text: str | None) -> list[str]:
        runs = _LETTER_RUN.findall(_ESCAPE.sub(" ", (text or "").lower()))
        return [f"{part}:{run}" for run in runs]

    def add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parts = zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            runs = [
                " ".join(extract_runs("host", host) + extract_runs("path", path))
                for host, path in parts
            ]
            yield {**batch_to_columns(batch), "runs": runs}

    runs_schema = StructType.fromDDL("runs string")
    with_runs = map_batches(urls, add_runs, StructType([*urls.schema, *runs_schema]))
    return materialize(with_runs.withColumn("spelling", compact_key(F.col("runs"))))


def _tokenize_urls(with_runs: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return the ordered `tokens` for each distinct `spelling`, empty if it has no letters."""
    runs = materialize(
        with_runs.select("spelling", "runs")
        .distinct()
        .select("spelling", F.posexplode(F.split("runs", " ")).alias("place", "run"))
    ).withColumn("name", F.substring_index("run", ":", -1))
    part = F.substring_index("run", ":", 1)
    tokens = F.transform("words", lambda word: F.concat_ws(":", part, word)).alias(
        "tokens"
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("place", tokens)))
    segmented = skew_safe_join(runs, segment_names(runs, unigrams), "name")
    return segmented.groupBy("spelling").agg(
        F.flatten(sorted_runs["tokens"]).alias("tokens")
    )
