"""Tests that quality counts match a naive implementation and that the distance metrics separate spam from prose."""

import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.quality import (
    DistanceLimit,
    QualityRules,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.texts import EDGE_CASE_DOCUMENTS, SYLLABLES, documents, generate_text

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_counts(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = list(zip(*[words[shift:] for shift in range(5)]))
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + shift
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for shift in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus where a third of the first language's documents are identical synthetic spam."""
    aa_docs = documents(
        spark,
        [generate_text(seed, 200) for seed in range(40)]
        + ["$$$ WIN 777 !!! " * 50] * 20,
    )
    return fit_references(
        aa_docs.union(
            documents(
                spark, [generate_text(seed, 200, "cc") for seed in range(20)], "cc"
            )
        )
    )


def test_base_counts_on_edge_case_texts(spark, references):
    texts = [
        "a a a a a a",
        "a b c d e f a b c d e",
        "a b c d",
        "e a b c d e",
        "x\n\nx\nx \n \n \nx\r\nx",
        "\x0b<é>\x0c|\x1c\x85&\N{NO-BREAK SPACE}\N{GRINNING FACE}",
        f"a b c d e a b c d e {generate_text(1, 40)}",
        f"a b c d e a b c d e {generate_text(1, 39)}",
    ]
    actual = sorted(
        collect_tuples(
            evaluate_quality(documents(spark, texts).coalesce(1), references),
            *BASE_COLUMNS,
        )
    )
    assert actual == [
        (doc_id, *expected_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-2:]] == [False, True]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, references):
    # The text is deliberately invalid UTF-8.
    corrupt_docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    assert collect_tuples(
        evaluate_quality(corrupt_docs, references), "n_words", "word_chars"
    ) == [(2, 3)]


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(
        np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_references_reflect_majority_of_documents_per_language(references):
    assert [reference.lang for reference in references] == ["aa", "cc"]
    for reference in references:
        assert set(reference.words[:10]) == set(SYLLABLES[reference.lang])
        assert (
            sum(reference.word_shares)
            == pytest.approx(1)
            == sum(reference.class_shares)
        )


@pytest.mark.parametrize("ending", ["", "{}"], ids=["exact", "near"])
def test_majority_duplicates_do_not_skew_language_reference(spark, ending):
    # The spam is synthetic test data.
    spam = generate_text("junk", 300, "bb").upper().replace(" ", " $$$ ")
    duplicates = [f"{spam} {ending.format(i)}" for i in range(100)]
    references = fit_references(
        documents(spark, [generate_text(seed, 200) for seed in range(30)] + duplicates)
    )
    actual = collect_tuples(
        evaluate_quality(
            documents(spark, [generate_text("judged", 400), spam]), references
        ),
        "doc_id",
        "kept",
    )
    assert sorted(actual) == [(0, True), (1, False)]
    assert set(references[0].words[:10]) == set(SYLLABLES["aa"])


def test_drops_spam_with_looser_limits_for_short_texts(spark, references):
    # The spam is synthetic test data.
    text = generate_text("judged", 400)
    keywords = [word for word in text.split() if word not in SYLLABLES["aa"]]
    expected_kept = {
        text: True,
        generate_text("judged", 400, "cc"): True,
        text.upper(): False,
        text.replace(" ", " ## "): False,
        " ".join(keywords): False,
        " ".join(keywords[:12]): True,
    }
    actual = sorted(
        collect_tuples(
            evaluate_quality(documents(spark, expected_kept), references),
            "doc_id",
            "base_failed",
            "kept",
        )
    )
    assert actual == [
        (doc_id, False, kept) for doc_id, kept in enumerate(expected_kept.values())
    ]


@pytest.mark.parametrize(
    ("uses", "kept"), [((0.9, 0.5), True), ((0.8, 0.8), False), ((0.1, 1.1), False)]
)
def test_drops_text_near_both_distance_limits(spark, references, uses, kept):
    docs = documents(spark, [f"{generate_text('judged', 60)} 2026"])
    (distances,) = collect_tuples(
        evaluate_quality(docs, references), "char_distance", "word_distance"
    )
    char_limit, word_limit = (
        DistanceLimit(distance / usage**0.5, 1, 0)
        for distance, usage in zip(distances, uses)
    )
    rules = QualityRules(characters=char_limit, words=word_limit)
    assert collect_tuples(evaluate_quality(docs, references, rules), "kept") == [
        (kept,)
    ]


def test_corpus_matches_brute_force_and_labels(spark, medium_dir):
    docs, labels = (
        read_corpus(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result = (
        queries.quality_verdicts(spark, medium_dir)
        .join(labels, "doc_id", "left")
        .toArrow()
    )
    assert_same_rows(
        collect_tuples(result, *BASE_COLUMNS),
        [(row.doc_id, *expected_base_counts(row.text)) for row in docs.collect()],
    )
    outcomes = Counter(collect_tuples(result, "base_failed", "quality", "kept"))
    assert outcomes[False, 1, False] <= 0.01 * outcomes[False, 1, True]
    assert outcomes[False, 0, True] <= 0.2 * outcomes[False, 0, False]


def test_edge_case_rows(odd_docs):
    result = evaluate_quality(
        odd_docs, fit_references(odd_docs, min_documents=1)
    ).toArrow()
    assert_same_rows(
        collect_tuples(result, *BASE_COLUMNS),
        [
            (doc_id, *expected_base_counts(text))
            for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        ],
    )
    for n_words, distance, failed, kept in collect_tuples(
        result, "n_words", "char_distance", "base_failed", "kept"
    ):
        assert (distance is None) == (n_words == 0) and kept != failed


def test_empty_tables(spark, no_docs, references):
    assert (
        fit_references(no_docs) == [] == evaluate_quality(no_docs, references).collect()
    )
    without_references = evaluate_quality(
        documents(spark, [generate_text(0, 50).upper()]), []
    )
    assert collect_tuples(without_references, "word_distance", "kept") == [(None, True)]
