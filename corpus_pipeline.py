"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER

The source folder contains `documents.parquet` and `benchmark.parquet`. Each stage writes a table
that the next stage reads in full. Extra columns pass through the first four stages, and all five
accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.decontamination import drop_contaminated
from parcelscope.llm.language import filter_by_language
from parcelscope.llm.letter_model import train_trigram_model
from parcelscope.llm.minhash import drop_near_duplicates
from parcelscope.llm.pii import with_surrogates
from parcelscope.llm.queries import read_table, get_surrogate_key, build_training_pieces
from parcelscope.session import build_session, enable_skew_handling, new_temp_path
from parcelscope.sources.folder import TableFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null and empty ones."""
    enable_skew_handling(spark)
    return filter_by_language(docs, train_trigram_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null ids are dropped."""
    enable_skew_handling(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`. No rows are dropped."""
    enable_skew_handling(spark)
    pseudonymized = with_surrogates(docs, get_surrogate_key(spark))
    return pseudonymized.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences, treating null text as empty."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write each stage's table to `target` (default: a new shared folder) and return the last."""
    folder = TableFolder(spark, target or new_temp_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of the documents and the benchmark")
    parser.add_argument("target", help="folder in which to store each stage's table")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target).drop("ids").show()
