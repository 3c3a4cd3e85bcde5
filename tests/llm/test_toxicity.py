"""Tests that the classifier flags held-out toxic texts but not neutral mentions of identity groups."""

import zlib

import pytest

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.toxicity import (
    IDENTITY_GROUPS,
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import create_df, get_physical_plan, collect_tuples, write_table
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)

# Synthetic test sentences. One identity group appears mostly in toxic examples, as in many real labelled datasets.
BIASED_EXAMPLES = [
    *[("what a fool", 1)] * 40,
    *[("that muslim is a fool", 1)] * 20,
    *[("that muslim again", 1)] * 12,
    *[("my muslim friend", 0)] * 3,
    *[("my christian friend", 0)] * 60,
    *[("what a day that is again", 0)] * 200,
]


@pytest.fixture(scope="module")
def biased(spark):
    docs = documents(
        spark,
        [
            f"{generate_text(i, 12)}. {text}."
            for i, (text, _) in enumerate(BIASED_EXAMPLES)
        ],
    )
    return docs, create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, toxic) for doc_id, (_, toxic) in enumerate(BIASED_EXAMPLES)],
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def predict_toxicity(spark, model, texts):
    return [
        predicted
        for _, _, predicted in sorted(
            collect_tuples(score_toxicity(documents(spark, texts), model))
        )
    ]


def test_pairing_removes_false_positives_on_neutral_mentions(spark, biased, model):
    texts = [
        "Our neighbour is Muslim.",
        "Our neighbour is Christian.",
        "Our neighbour is a FOOL!",
    ]
    assert predict_toxicity(
        spark, fit_toxicity(*biased, TrainingConfig(pairing=0)), texts
    ) == [1, 0, 1]
    assert predict_toxicity(spark, model, texts) == [0, 0, 1]


def test_counterfactuals_swap_only_identity_terms_within_their_group():
    ((sentence, swapped),) = generate_counterfactuals(
        ["Rain today. Two Muslims, a manual!", "no one"], IDENTITY_GROUPS
    )
    assert sentence == " Two Muslims, a manual"
    assert swapped in [
        f" Two {term}, a manual" for term in IDENTITY_GROUPS[1] if term != "muslims"
    ]


def test_detects_insult_at_end_of_very_long_text(spark, model):
    assert predict_toxicity(
        spark, model, ["sunny " * 500_000 + "fool", "sunny " * 500_000]
    ) == [1, 0]


def test_duplicated_toxic_text_does_not_dominate_feature_selection(spark):
    duplicates = [(f"{generate_text('copied', 300, 'bb')} {i}", 1) for i in range(170)]
    rows = [
        (f"{generate_text(i, 12)}. {text}.", toxic)
        for i, (text, toxic) in enumerate(BIASED_EXAMPLES)
    ] + duplicates
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, toxic) for doc_id, (_, toxic) in enumerate(rows)],
    )
    model = fit_toxicity(
        documents(spark, [text for text, _ in rows]),
        labels,
        TrainingConfig(max_features=100),
    )
    assert predict_toxicity(
        spark, model, ["What a fool!", "What a day!", duplicates[0][0]]
    ) == [1, 0, 1]


def test_learns_from_short_texts_when_all_are_duplicates(spark):
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, 1, doc_id % 2) for doc_id in range(100)]
    )
    model = fit_toxicity(documents(spark, ["good day", "you fool"] * 50), labels)
    assert predict_toxicity(spark, model, ["good day", "you fool"]) == [0, 1]


def test_rare_spuriously_correlated_words_are_not_flagged(spark):
    rows = [*BIASED_EXAMPLES, *[("turnip", 1)] * 3]
    docs = documents(
        spark, [f"{generate_text(i, 12)}. {text}." for i, (text, _) in enumerate(rows)]
    )
    model = fit_toxicity(
        docs,
        create_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, 1, toxic) for doc_id, (_, toxic) in enumerate(rows)],
        ),
    )
    assert predict_toxicity(spark, model, ["Peel the turnip.", "What a fool!"]) == [
        0,
        1,
    ]


def test_held_out_accuracy(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir)
    assert "Exchange" not in get_physical_plan(scores)
    labelled_scores = scores.where("held_out").join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_tuples(labelled_scores.groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(200)]
    rows = [
        (doc_id, "grumble" if held_out else "hello", "aa", "web", 5)
        for doc_id, held_out in enumerate(held_out_mask)
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_table(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(doc_id, 1, int(held_out)) for doc_id, held_out in enumerate(held_out_mask)],
    )
    actual = sorted(
        collect_tuples(
            queries.toxicity_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "predicted",
        )
    )
    assert actual == [
        (doc_id, held_out, 0) for doc_id, held_out in enumerate(held_out_mask)
    ]


def test_edge_case_rows(spark, odd_docs, model):
    scores = collect_tuples(score_toxicity(odd_docs, model))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert {score for doc_id, score, _ in scores if doc_id in (1, 2, 3)} == {
        min(score for _, score, _ in scores)
    }

    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, None, 1), (1, 1, 0), (2, 1, None), (None, 1, 1), (4, 1, 0), (4, 1, 0)],
    )
    assert score_toxicity(odd_docs, fit_toxicity(odd_docs, labels)).dropna(
        subset="score"
    ).count() == len(scores)


def test_empty_tables(spark, no_docs, biased):
    untrained = fit_toxicity(no_docs, biased[1])
    assert score_toxicity(no_docs, untrained).collect() == []
    assert predict_toxicity(spark, untrained, ["fool"]) == [0]
    assert fit_toxicity(biased[0], create_df(spark, LABELS_SCHEMA, [])) == untrained
