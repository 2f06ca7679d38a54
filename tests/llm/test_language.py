"""Tests for language identification from combined signals, using synthetic sentences and hosts."""

import pytest
from pyspark.sql import functions as F

from parcelscope.llm.language import (
    filter_by_language,
    identify_languages,
    extract_page_signals,
)
from parcelscope.llm.letter_model import train_trigram_model
from tests.llm.support import table

LANGUAGE_SIGNALS_SCHEMA = "id string, text string, declared string, host string"
GERMAN = "der hund schläft zwischen bäumen"
FRENCH = "les oiseaux voyagent quelquefois où"
# Both training texts contain this word once and have the same length, so it favours neither language.
AMBIGUOUS_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("DE-at", f"{GERMAN} {AMBIGUOUS_WORD} zu"),
        ("fr", f"{FRENCH} {AMBIGUOUS_WORD}"),
    ]
    rows += [(None, "ignored"), ("und", "ignored"), ("it", None)]
    return train_trigram_model(table(spark, rows, "lang string, text string"))


def detect_languages(spark, model, rows):
    result = identify_languages(
        table(spark, rows, LANGUAGE_SIGNALS_SCHEMA, clashing=True), model
    ).collect()
    assert len(result) == len(rows)
    return {row.id: row for row in result}


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rows = [(None, GERMAN, "de", "a.hunde.example")] * 20
    rows += [(None, FRENCH, "fr", "a.oiseaux.example")] * 20
    cases = {}
    for code, domain in (("de", "hunde"), ("fr", "oiseaux")):
        cases[f"{code} by host"] = (
            AMBIGUOUS_WORD,
            None,
            f"user@A.{domain}.example:8080",
        )
        cases[f"{code} by domain"] = (AMBIGUOUS_WORD, None, f"new.{domain}.example")
        cases[f"{code} by suffix"] = (AMBIGUOUS_WORD, None, f"unseen.{code}")
        cases[f"{code} by markup"] = (AMBIGUOUS_WORD, f"{code}-CH", f"{code}.test")
    cases["fr by text"] = (FRENCH, "de", "a.hunde.example")
    result = detect_languages(
        spark, model, rows + [(name, *case) for name, case in cases.items()]
    )
    assert {name: result[name].language for name in cases} == {
        name: name[:2] for name in cases
    }
    assert all(result[name].confidence > 0.7 for name in cases)


def test_page_is_excluded_from_its_own_prior(spark, model):
    result = detect_languages(
        spark,
        model,
        [("alone", AMBIGUOUS_WORD, None, "a.test"), (None, FRENCH, None, "b.x")],
    )
    assert result["alone"].confidence == pytest.approx(0.5, abs=0.02)


def test_texts_without_letters_or_in_unseen_scripts_are_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 3",
        "совсем другой язык и другие буквы",
        "1 " * 300_000 + GERMAN,
    ]
    result = detect_languages(
        spark, model, [(str(i), text, "de", None) for i, text in enumerate(texts)]
    )
    assert model.languages == ["de", "fr"]
    predictions = [
        (result[row_id].language, result[row_id].accepted) for row_id in "01234"
    ]
    assert predictions == [("und", False)] * 4 + [("de", True)]


def test_extracts_visible_text_declared_language_and_host(spark):
    lang_attr_html = '<HTML data-lang="x" LANG=fr-CA><script>var a="</p>"</script><!-- b -->c&amp;<b>d'
    meta_tag_html = '<meta content="DE" http-equiv="Content-Language"><style>e'
    rows = [
        (1, "https://A.example/x", lang_attr_html),
        (2, "none", meta_tag_html),
        (3, None, None),
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    result = sorted(extract_page_signals(pages, F.col("page_id")).collect())
    assert [((row.text or "").split(), row.declared, row.host) for row in result] == [
        (["c", "d"], "fr", "a.example"),
        ([], "de", ""),
        ([], None, ""),
    ]


def test_only_rejected_rows_are_dropped(spark, model):
    rows = [(1, GERMAN, None, None), (1, "", "de", "s"), (None, GERMAN, "de", "s")]
    rows += [(2, FRENCH, "fr", "s")]
    docs = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string",
        clashing=True,
    )
    filtered_docs = filter_by_language(docs, model, languages=["de"])
    assert (
        filtered_docs.dtypes == docs.dtypes
        and [row.text for row in filtered_docs.collect()] == [GERMAN] * 2
    )


def test_handles_empty_input_or_untrained_model(spark, model):
    assert detect_languages(spark, model, []) == {}
    untrained = train_trigram_model(table(spark, [], "lang string, text string"))
    assert (
        detect_languages(spark, untrained, [("a", GERMAN, "de", None)])["a"].language
        == "und"
    )


def test_identifies_held_out_documents_from_text_alone(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    null_string = F.lit(None).cast("string")
    held_out = docs.filter("doc_id % 2 = 1").select(
        "lang", "text", null_string, null_string
    )
    result = identify_languages(
        held_out.toDF("id", "text", "declared", "host"),
        train_trigram_model(docs.filter("doc_id % 2 = 0")),
    )
    assert (
        result.filter("id = language AND accepted").count() >= 0.99 * held_out.count()
    )
