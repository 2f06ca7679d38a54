"""Apply each corpus operator to a folder of tables using its production settings."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import language, url_filter
from parcelscope.llm.decontamination import compute_benchmark_overlap
from parcelscope.llm.embedding_dedup import find_embedding_duplicates
from parcelscope.llm.letter_model import train_trigram_model
from parcelscope.llm.markup import extract_visible_text
from parcelscope.llm.minhash import find_near_duplicates
from parcelscope.llm.packing import pack_documents
from parcelscope.llm.pii import replace_personal_data
from parcelscope.llm.segmentation import compute_unigram_costs
from parcelscope.llm.shingles import MinHash
from parcelscope.llm.tokenization import get_tokenizer_path
from parcelscope.llm.toxicity import score_toxicity, train_toxicity
from parcelscope.llm.url_filter import ALLOW, BLOCK, Rule
from parcelscope.llm.warc_reader import build_capture_index, read_warc
from parcelscope.llm.warc_writer import write_warc
from parcelscope.operators.staging import broadcast_if_small
from parcelscope.session import enable_skew_handling, new_temp_path
from parcelscope.sources.folder import TableFolder

log = logging.getLogger(__name__)

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SURROGATE_KEY_SETTING = "spark.parcelscope.surrogateSecret"
DEMO_SURROGATE_KEY = "public key for trial runs"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table and enable skew join handling for the session."""
    enable_skew_handling(spark)
    return TableFolder(spark, folder).read(name)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates, or warn and use the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key or DEMO_SURROGATE_KEY


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(docs, get_tokenizer_path(VOCABULARY_FILE), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, folder, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding a 25% holdout set from model training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_held_out(F.col("doc_id"))
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    toxic_ids = broadcast_if_small(labels.filter(F.col("toxic") == 1).select("doc_id"))
    positives = docs.join(toxic_ids, "doc_id", "left_semi")
    model = train_toxicity(positives, docs.filter(~is_held_out), prior)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a classifier on the URL's words."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select(extract_visible_text("html").alias("text"))
    unigrams = compute_unigram_costs(texts, listed=url_filter.UNWANTED_WORDS)
    classifier = url_filter.train_url_classifier(
        url_filter.apply_rules(pages, URL_RULES), unigrams
    )
    return url_filter.classify_urls(pages, URL_RULES, classifier)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and page with a model trained on the documents."""
    docs, pages = (read_table(spark, folder, name) for name in ("documents", "pages"))
    signals = language.extract_document_signals(docs, F.struct("doc_id")).unionByName(
        language.extract_page_signals(pages, F.struct("page_id")),
        allowMissingColumns=True,
    )
    predictions = language.identify_languages(signals, train_trigram_model(docs))
    return predictions.select("id.*", *predictions.drop("id").columns)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings that have the same label and high cosine similarity."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogates and summarize the replacements."""
    replaced = replace_personal_data(
        read_table(spark, folder, "documents"), get_surrogate_key(spark)
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("replacements.kind")), ",")
    return replaced.select(
        "doc_id",
        "text",
        F.size("replacements").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to the shared folder, then read back and index the records."""
    pages = read_table(spark, folder, "pages")
    output_path = new_temp_path(spark, "archive")
    return build_capture_index(
        read_warc(write_warc(pages, output_path, datetime.now(timezone.utc)))
    )


def _is_held_out(doc_id: Column) -> Column:
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)
