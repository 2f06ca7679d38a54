"""Tests for the corpus queries on the generated sample tables."""

import zlib

import pytest
from tokenizers import Tokenizer

from parcelscope.llm import queries
from parcelscope.llm.duckdb_sql import get_query_sql
from parcelscope.llm.tokenization import ids_to_bytes, get_tokenizer_path
from tests.llm.support import connect_corpus_db


@pytest.fixture(scope="module")
def database(sample_folder):
    return connect_corpus_db(sample_folder)


@pytest.mark.parametrize("name", ["archived_pages", "contamination", "near_duplicates"])
def test_exact_queries_match_duckdb(spark, sample_folder, database, name):
    result = getattr(queries, name)(spark, sample_folder)
    expected = database.sql(get_query_sql(name))
    assert result.columns == expected.columns
    assert sorted(result.collect()) == sorted(expected.fetchall())


def test_piece_checksums_match_reference_token_ids(spark, sample_folder, database):
    encode = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE)).encode
    texts = database.sql("SELECT doc_id, text FROM documents").fetchall()
    token_ids = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for piece in pieces:
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (
            piece.ids_crc32 == zlib.crc32(ids_to_bytes(expected_ids))
            and piece.offset + piece.length <= 2048
        )
    total_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, token_ids.values()))
        >= 0.96 * total_capacity
    )


def test_held_out_toxicity_predictions_are_well_above_chance(
    spark, sample_folder, database
):
    scores = queries.toxicity_scores(spark, sample_folder).toPandas()
    held_out = scores[scores.held_out].merge(database.table("labels").df())
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out.doc_id)
    flag_rates = held_out.groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.5 and flag_rates[0] < 0.05


def test_gambling_hosts_are_blocked_when_no_rule_matches(spark, sample_folder):
    unmatched = (
        queries.url_verdicts(spark, sample_folder).where("rule IS NULL").toPandas()
    )
    is_gambling = unmatched.host.str.contains("casino|bets")
    assert set(unmatched.verdict[is_gambling]) == {"block"}
    assert (unmatched.verdict[~is_gambling] == "allow").mean() > 0.8


def test_detected_languages_match_declared_page_and_document_languages(
    spark, sample_folder, database
):
    result = queries.languages(spark, sample_folder).toPandas()
    docs, pages = (
        result.merge(database.table(name).df()) for name in ("documents", "pages")
    )
    assert len(result) == len(docs) + len(pages)
    assert (docs.language == docs.lang).mean() > 0.99
    assert (pages.language == pages.url.str.split("/").str[3]).mean() > 0.95
