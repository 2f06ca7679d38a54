"""Replacing personal data by surrogates that keep a text natural, with built-in functions only.

E-mail, network and street addresses, phone, card, account and national id numbers, secrets, birth
dates and names are replaced by others of the same kind, script and format. A name keeps its gender
and a birth date its year.
Throughout the corpus, an entity has one surrogate however it is spelled, and no two share one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm import mentions
from parcelscope.llm.groups import row_key
from parcelscope.llm.surrogates import (
    PERMUTED_KINDS,
    generate_surrogate,
    match_mention_format,
)
from parcelscope.operators.staging import broadcast_if_small, materialize

ENTITY_KEYS = ["kind", "entity"]
MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): the new text and its `replacements` (kind, surrogate).

    Whoever has `key` can test guesses of the real values, so keep it secret. Values derived from
    it show in query plans, and the staged mentions hold real data: protect logs and checkpoints.

    A text without personal data stays as it is, also a null or empty one. Texts of any length are
    searched whole. Repeated rows and null ids are treated like others. No rows give no rows.
    """
    return _pseudonymize(docs, key).select("row.doc_id", "row.text", "replacements")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with all its columns, and with the text that `replace_personal_data` gives."""
    return _pseudonymize(docs, key).select("row.*")


def find_mentions(docs: DataFrame) -> DataFrame:
    """One row per mention: its text's `row_key` and `names`, its `number` there, and its parts."""
    mention, kind = F.col("mention"), F.col("kind")
    found = F.regexp_extract_all(
        "text", mentions.build_mention_pattern(F.col("names")), 0
    )
    inner_length = F.length(mention) - F.length("head") - F.length("tail")
    return (
        docs.select(row_key().alias("row_key"), "text")
        .withColumn("names", mentions.extract_name_words(F.col("text")))
        .select("row_key", "names", F.posexplode(found).alias("number", "mention"))
        .withColumn("names", F.when(F.col("number") == 0, F.col("names")))
        .withColumn("kind", mentions.classify_mention(mention))
        .withColumn("head", mentions.extract_preserved_prefix(mention, kind))
        .withColumn("tail", mentions.extract_preserved_suffix(mention, kind))
        .withColumn("core", F.substring(mention, F.length("head") + 1, inner_length))
        .withColumn("entity", mentions.normalize_entity(F.col("core"), kind))
        .drop("mention")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct (kind, entity) a `surrogate` that is neither taken nor a real entity.

    Where several propose the same one, the least entity gets it and the others propose again.
    Given names and birth dates only trade places, so they may be real ones.
    """
    real = materialize(entities.select(*ENTITY_KEYS).distinct())
    invented = real.filter(~F.col("kind").isin(*PERMUTED_KINDS))
    reserved = invented.withColumn("surrogate", F.col("entity"))
    pending, settled = real, []
    for attempt in range(MAX_ATTEMPTS):
        proposed = generate_surrogate(F.col("kind"), F.col("entity"), key, attempt)
        claims = pending.withColumn("surrogate", proposed)
        for taken in (reserved, *settled):
            claims = claims.unionByName(taken.drop("entity"), allowMissingColumns=True)
        is_free = F.count("entity") == F.count("*")
        contests = materialize(
            claims.groupBy("kind", "surrogate")
            .agg(F.when(is_free, F.min("entity")).alias("entity"))
            .filter(F.col("entity").isNotNull())
        )
        settled.append(contests)
        pending = materialize(pending.join(contests, ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, settled)
    raise RuntimeError(
        "a kind of entity has too few values left for distinct surrogates"
    )


def _pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    found = materialize(find_mentions(docs))
    spelled = match_mention_format(F.col("core"), F.col("kind"), F.col("surrogate"))
    replacement = F.struct("kind", F.concat("head", spelled, "tail").alias("surrogate"))
    in_order = F.array_sort(
        F.collect_set(F.struct("number", replacement.alias("replacement")))
    )
    edits = broadcast_if_small(
        found.join(assign_surrogates(found, key), ENTITY_KEYS)
        .groupBy("row_key")
        .agg(
            F.max("names").alias("names"), in_order["replacement"].alias("replacements")
        )
    )
    gaps = F.split("row.text", mentions.build_mention_pattern(F.col("names")))
    parts = F.zip_with(
        gaps, "replacements", lambda gap, new: F.concat_ws("", gap, new.surrogate)
    )
    text = F.when(F.isnull("replacements"), F.col("row.text")).otherwise(
        F.array_join(parts, "")
    )
    return (
        docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
        .join(edits, "row_key", "left")
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.coalesce("replacements", F.array()).alias("replacements"),
        )
    )
