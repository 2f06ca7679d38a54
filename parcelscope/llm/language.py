"""Language identification that combines four signals using Bayes' rule.

    P(language | page) ~ P(text | language) * P(declared | language)
                         * P(suffix | language) * P(language | host)

The text likelihood dominates for long texts; the other signals disambiguate short or mixed ones.
The host prior is estimated from the texts of the host's other pages and smoothed hierarchically
towards the rest of its domain, the rest of its suffix (TLD), and finally the corpus. The accuracy
of declared languages is also estimated from the data.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.groups import row_key, exclude_rows
from parcelscope.llm.letter_model import UNDETERMINED, TrigramModel, language_code
from parcelscope.llm.markup import (
    extract_declared_language,
    extract_host,
    extract_visible_text,
)
from parcelscope.llm.tasks import Columns, to_list_column, map_texts
from parcelscope.operators.staging import broadcast_if_small, materialize

# Country-code TLDs associated with each language.
LANGUAGE_TLDS = {
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "be ca ch fr lu",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn hk tw",
}
# Likelihood ratio of a TLD for an associated language versus any other language.
LANGUAGE_TLD_ODDS = 10.0
# Each byte appears in three trigrams, so log-likelihoods are scaled to avoid triple counting.
TRIGRAM_OVERLAP = 3.0


def extract_page_signals(pages: DataFrame, id_col: Column) -> DataFrame:
    """Build the `identify_languages` input from `pages` (url, html), keyed by `id_col`."""
    return pages.select(
        id_col.alias("id"),
        extract_visible_text("html").alias("text"),
        extract_declared_language("html").alias("declared"),
        extract_host("url").alias("host"),
    )


def extract_document_signals(docs: DataFrame, id_col: Column) -> DataFrame:
    """Build the `identify_languages` input from `docs` (text, lang, source), keyed by `id_col`.

    `source` is used as the host and `lang` as the declared language.
    """
    return docs.select(
        id_col.alias("id"),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
    )


def identify_languages(
    signals: DataFrame,
    model: TrigramModel,
    min_confidence: float = 0.5,
    smoothing: float = 5.0,
) -> DataFrame:
    """Classify each row of `signals` (id, text, declared, host) by its full text and metadata.

    Returns per row: id, the most likely `language`, its `confidence`, the text-only prediction
    `text_language`, and `accepted`, which is true if a known language meets `min_confidence`.
    `smoothing` is the pseudo-count, in pages, given to the parent level in each prior.

    Text that resembles no known language is labelled `und`. Text without letters, including null
    or empty text, is `und` with confidence 0. Null or unknown declared languages are ignored, and
    null hosts are grouped as one host. Ties resolve to the first language code. Duplicate rows and
    null ids are classified like any other row.
    """
    classes = [*model.languages, UNDETERMINED]
    host = F.regexp_replace(
        F.lower(F.coalesce("host", F.lit(""))), r"^.*@|\.?(:\d*)?$", ""
    )
    broadcast_model = signals.sparkSession.sparkContext.broadcast(model)
    scored = materialize(
        map_texts(
            signals.select(
                "id",
                "text",
                language_code("declared").alias("declared"),
                host.alias("host"),
            ),
            partial(_compute_text_likelihoods, model=broadcast_model),
            "vote int, likelihoods array<double>",
        )
    )
    text_language = F.get(F.lit(classes), "vote")
    has_known_declaration = F.col("declared").isin(model.languages)
    num_matching, num_declared = scored.agg(
        F.count_if(F.col("declared") == text_language),
        F.count_if(has_known_declaration & F.col("vote").isNotNull()),
    ).first()
    # Odds that the declared language is the true language rather than a specific other one.
    declared_odds = (
        (num_matching + 1)
        / (num_declared - num_matching + 1)
        * max(len(classes) - 1, 1)
    )

    def compute_joint_score(likelihood: Column, index: Column) -> Column:
        language = F.get(F.lit(classes), index)
        own_vote = F.col("vote").eqNullSafe(index).cast("int")
        return (
            likelihood
            * F.when(F.col("declared") == language, declared_odds).otherwise(1.0)
            * F.get("suffix_odds", index)
            * F.greatest(F.get("votes", index) - own_vote, F.lit(1e-12))
        )

    scores = F.col("joints")
    has_letters = F.col("vote").isNotNull()
    prediction = F.get(
        F.lit(classes), F.array_position(scores, F.array_max(scores)).cast("int") - 1
    )
    confidence = F.array_max(scores) / _array_sum(scores)
    is_accepted = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    return (
        scored.join(
            broadcast_if_small(_compute_host_priors(scored, classes, smoothing)), "host"
        )
        .withColumn("joints", F.transform("likelihoods", compute_joint_score))
        .select(
            "id",
            F.when(has_letters, prediction).otherwise(UNDETERMINED).alias("language"),
            F.when(has_letters, confidence).otherwise(0.0).alias("confidence"),
            F.coalesce(text_language, F.lit(UNDETERMINED)).alias("text_language"),
        )
        .withColumn("accepted", is_accepted)
    )


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    languages: list[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep the rows of `docs` (doc_id, text, lang, source) accepted as one of `languages`.

    `languages` defaults to all languages in the model. All columns are preserved unchanged.
    """
    predictions = identify_languages(
        extract_document_signals(docs, row_key()), model, min_confidence
    )
    is_target_language = F.col("language").isin(
        model.languages if languages is None else languages
    )
    rejected = predictions.filter(~(F.col("accepted") & is_target_language))
    return exclude_rows(docs, rejected.withColumnRenamed("id", "row_key"))


def _compute_text_likelihoods(
    texts: list[bytes], model: Broadcast[TrigramModel]
) -> Columns:
    trigram_counts, log_likelihoods = model.value.log_likelihoods(texts)
    relative_likelihoods = np.exp(
        (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / TRIGRAM_OVERLAP
    )
    votes = np.ma.masked_array(
        log_likelihoods.argmax(axis=1).astype(np.int32), trigram_counts == 0
    )
    return {"vote": votes, "likelihoods": to_list_column(relative_likelihoods)}


def _compute_host_priors(
    scored: DataFrame, classes: list[str], smoothing: float
) -> DataFrame:
    """Return hierarchically smoothed page counts (`votes`) and TLD odds per host and class."""
    class_indices = range(len(classes))
    hosts = materialize(
        scored.groupBy("host")
        .agg(
            F.array(*[F.count_if(F.col("vote") == i) for i in class_indices]).alias(
                "host_votes"
            )
        )
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]*)$", 1))
    )
    vote_totals = F.array(*[F.sum(F.col("host_votes")[i]) for i in class_indices])
    corpus_votes = [(votes or 0) + 1 for votes in hosts.agg(vote_totals).first()[0]]
    priors = hosts.withColumn(
        "prior", F.lit([votes / sum(corpus_votes) for votes in corpus_votes])
    )
    for level in ("suffix", "domain"):
        votes = hosts.groupBy(level).agg(vote_totals.alias(f"{level}_votes"))
        priors = priors.join(broadcast_if_small(votes), level)

    def smooth_votes(votes: Column) -> Column:
        return F.zip_with(
            votes, "prior", lambda count, prior: count + smoothing * prior
        )

    # Subtract the child level's votes at each level to avoid double counting.
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        sibling_votes = F.zip_with(
            f"{level}_votes", f"{child_level}_votes", lambda total, child: total - child
        )
        priors = (
            priors.withColumn("prior", smooth_votes(sibling_votes))
            .withColumn("weight", _array_sum(F.col("prior")))
            .withColumn(
                "prior", F.transform("prior", lambda votes: votes / F.col("weight"))
            )
        )
    tld_matches = [
        F.col("suffix").isin(LANGUAGE_TLDS.get(code, "").split()) for code in classes
    ]
    odds = F.array(
        *[
            F.when(is_match, LANGUAGE_TLD_ODDS).otherwise(1.0)
            for is_match in tld_matches
        ]
    )
    return priors.select(
        "host",
        smooth_votes(F.col("host_votes")).alias("votes"),
        odds.alias("suffix_odds"),
    )


def _array_sum(array_col: Column) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
