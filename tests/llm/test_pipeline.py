"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.support import make_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(texts):
        rows = [
            (doc_id, text, "en", None, text and len(text) or 0)
            for doc_id, text in texts
        ]
        docs = table(spark, rows, DOCUMENTS_SCHEMA, clashing=True)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        items = table(spark, [(1, make_text(30, 99))], "item_id long, text string")
        items.write.parquet(f"{tmp_path}/benchmark.parquet")
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        stage_names = [name for name, _ in corpus_pipeline.STAGES]
        stage_outputs = [
            spark.read.parquet(f"{tmp_path}/out/{name}.parquet") for name in stage_names
        ]
        assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
        return [sorted(df.collect()) for df in stage_outputs]

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run_on):
    texts = [
        (1, make_text(100, 1)),
        (1, make_text(100, 1)),
        (2, None),
        (3, "123 !"),
        (4, make_text(99, 1)),
    ]
    texts += [
        (5, make_text(30, 99) + " and more"),
        (6, f"{make_text(5000, 6)} nobody@mail.test"),
    ]
    stage_outputs = run_on(texts)
    assert [[row.doc_id for row in rows] for rows in stage_outputs[:4]] == [
        [1, 1, 4, 5, 6],
        [1, 5, 6],
        [1, 6],
        [1, 6],
    ]
    clean_doc, redacted_doc = stage_outputs[3]
    assert clean_doc == stage_outputs[0][0] and redacted_doc.n_chars == len(
        redacted_doc.text
    )
    assert (
        redacted_doc.text.startswith(make_text(5000, 6))
        and "nobody@mail" not in redacted_doc.text
    )
    token_counts = {piece.doc_id: piece.doc_tokens for piece in stage_outputs[4]}
    assert set(token_counts) == {1, 6} and sum(
        piece.length for piece in stage_outputs[4]
    ) == sum(token_counts.values())


def test_every_stage_handles_empty_corpus(run_on):
    assert run_on([]) == [[]] * 5
