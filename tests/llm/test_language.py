"""Tests that suffix automaton parsing matches a naive substring search and identifies held-out texts' languages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.corpus import is_held_out, read_corpus
from orderlake.llm.language import (
    SEGMENT_LENGTH,
    SuffixAutomaton,
    count_phrases,
    fit_languages,
    identify_language,
)
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, SYLLABLES, documents, generate_text


def count_greedy_phrases(text, reference):
    count, phrase = 0, None
    for pos in range(len(text)):
        symbol = text[pos : pos + 1]
        if pos % SEGMENT_LENGTH and phrase + symbol in reference:
            phrase += symbol
        else:
            count, phrase = count + 1, symbol
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 300, "bb": 20, "cc": 3}
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ] + [("ka", "tiny")]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row, None, None) for doc_id, row in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def automata(labelled):
    return fit_languages(labelled, reference_bytes=5_000)


@settings(database=None, deadline=None)
@given(
    st.text("abé", min_size=1, max_size=40),
    st.lists(st.text("abéz", max_size=30), min_size=1),
    st.integers(1, 30),
)
def test_phrase_counts_match_substring_search(reference, texts, repeats):
    reference, texts = reference.encode(), [text.encode() * repeats for text in texts]
    (actual,) = count_phrases(texts, [SuffixAutomaton.of("xx", reference)])
    assert actual.tolist() == [count_greedy_phrases(text, reference) for text in texts]


def test_prediction_uses_full_text_and_is_unbiased_by_reference_size(spark, automata):
    texts = [generate_text("new", 8, lang).upper() for lang in SYLLABLES] + [
        generate_text(0, 2_000) + generate_text(0, 9_000, "bb")
    ]
    actual = sorted(
        collect_tuples(
            identify_language(documents(spark, texts), automata), "doc_id", "lang_pred"
        )
    )
    assert [lang for _, lang in actual] == [*SYLLABLES, "bb"]


def test_references_are_size_limited_and_independent_of_partitioning(
    labelled, automata
):
    assert max(automaton.reference_bytes for automaton in automata) == 5_000
    refitted = fit_languages(labelled.repartition(5), reference_bytes=5_000)
    assert [automaton.table.tobytes() for automaton in refitted] == [
        automaton.table.tobytes() for automaton in automata
    ]
    with pytest.raises(ValueError, match="languages"):
        fit_languages(labelled, reference_bytes=2**20)


def test_tie_resolves_to_first_language(spark):
    identical_automata = [
        SuffixAutomaton.of(lang, b" ka ro ") for lang in ("one", "two")
    ]
    assert collect_tuples(
        identify_language(documents(spark, ["ka"]), identical_automata),
        "lang_pred",
        "score",
    ) == [("one", 0.5)]


def test_held_out_accuracy(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).join(
        read_corpus(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, labelled, tmp_path):
    relabelled = labelled.withColumn(
        "lang", F.when(is_held_out(), "hidden").otherwise("known")
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(
        collect_tuples(queries.document_languages(spark, str(tmp_path)), "lang_pred")
    ) == {("known",)}


def test_edge_case_rows(spark, odd_docs):
    docs = odd_docs.unionByName(documents(spark, ["12 + 3!"]), allowMissingColumns=True)
    actual = collect_tuples(
        identify_language(docs, fit_languages(odd_docs)), "doc_id", "lang_pred", "score"
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und") for _, lang, score in actual
    )
    expected = {
        "und": [0, 1, 2, 3, None],
        "aa": [4, 4, 4, None, -(2**63)],
        "": [2**63 - 1],
    }
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, lang) for lang in expected for doc_id in expected[lang]],
    )


def test_empty_tables(spark, no_docs, automata):
    assert (
        fit_languages(no_docs) == [] == identify_language(no_docs, automata).collect()
    )
    assert collect_tuples(identify_language(documents(spark, ["ka"]), [])) == [
        (0, "und", 0.0, None)
    ]
