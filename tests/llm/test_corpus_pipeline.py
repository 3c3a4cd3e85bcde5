"""Test that each pipeline stage affects only its target documents and preserves the document schema."""

import pytest

import corpus_pipeline
from orderlake.llm.corpus import read_corpus
from orderlake.support.scratch import materialize
from tests.helpers import assert_same_rows, collect_tuples, write_table
from tests.llm.test_packing import expected_pieces
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    replace_words,
)

# The insults and the email address are synthetic test data.
BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(100, 300)}
TOXIC_DOCS = {doc_id: f"{CLEAN_DOCS[doc_id + 100]} dolt" for doc_id in range(40)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: replace_words(CLEAN_DOCS[101], [50])}
CONTAMINATED_DOCS = {
    302: f"{generate_text(302, 60)} {replace_words(BENCHMARK_TEXT, [10, 20])}"
}
PII_DOCS = {303: f"{generate_text(303, 60)} someone@example.org"}
REDACTED_DOCS = {303: f"{generate_text(303, 60)} [EMAIL]"}


def make_document_rows(texts_by_id):
    return [
        (doc_id, text, "aa", "web", len(text)) for doc_id, text in texts_by_id.items()
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    write_table(
        folder / "documents.parquet",
        DOCUMENTS_SCHEMA,
        make_document_rows(
            TOXIC_DOCS | CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
        ),
    )
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id in TOXIC_DOCS | CLEAN_DOCS
        if doc_id >= 10
    ]
    write_table(folder / "labels.parquet", LABELS_SCHEMA, labels)
    write_table(folder / "benchmark.parquet", BENCHMARK_SCHEMA, [(0, BENCHMARK_TEXT)])
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs = read_corpus(spark, data_dir, "documents")
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | PII_DOCS,
        CLEAN_DOCS | REDACTED_DOCS,
    ]
    for (name, stage), expected_texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.schema == DOCUMENTS_SCHEMA
        assert sorted(collect_tuples(docs)) == make_document_rows(expected_texts)


def test_run_packs_filtered_and_redacted_documents(spark, data_dir):
    packed = collect_tuples(
        corpus_pipeline.run(spark, data_dir),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    )
    assert sorted(packed) == list(
        expected_pieces((CLEAN_DOCS | REDACTED_DOCS).items(), 4096)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_edge_case_rows(spark, odd_docs, data_dir, name, stage):
    expected = {
        "near_duplicates": list(dict.fromkeys(EDGE_CASE_DOCUMENTS)),
        "packing": expected_pieces([row[:2] for row in EDGE_CASE_DOCUMENTS], 4096),
    }.get(name, EDGE_CASE_DOCUMENTS)
    result = stage(spark, odd_docs, data_dir)
    assert name == "packing" or result.columns == DOCUMENTS_SCHEMA.names
    assert_same_rows(
        [row[:4] for row in collect_tuples(result)], [row[:4] for row in expected]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_tables(spark, no_docs, data_dir, name, stage):
    assert stage(spark, no_docs, data_dir).collect() == []
