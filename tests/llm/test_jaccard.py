"""Test that the Jaccard similarity join matches an all-pairs comparison exactly, regardless of partitioning."""

import random
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import jaccard, queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.brute_force import find_connected_components
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    ORDINARY,
    VERY_LONG,
    documents,
    generate_text,
    replace_words,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def links_among(sets, threshold_pct=80):
    return {
        (a, b): overlap
        for (a, set_a), (b, set_b) in combinations(sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    }


def expected_groups(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = links_among(sets)
    components = find_connected_components(set(sets), edges)
    return [
        (doc, len(sets[doc]), min(components[doc]), sum(doc in edge for edge in edges))
        for doc in sets
    ]


@pytest.fixture(scope="module")
def texts():
    """Texts covering a large near-duplicate cluster, a transitive chain, the exact threshold,
    shared passages, templates, exact duplicates and short inputs.
    """
    rng = random.Random(0)
    base = generate_text("base", 150)
    chain_base = generate_text("chain", 200)
    near_dups = [
        replace_words(base, rng.sample(range(150), rng.randrange(5)), rng.choice("xy"))
        for _ in range(120)
    ]
    chain = [replace_words(chain_base, range(0, 20 * step, 10)) for step in range(10)]
    threshold_cases = [
        " ".join(f"w{i}" for i in range(n_words)) for n_words in (104, 84, 67)
    ]
    shared_prefix = [
        f"{generate_text('notice', 70)} {generate_text(i, 30)}" for i in range(20)
    ]
    template = generate_text("form", 94)
    templated = [
        f"{template} {generate_text(f'{i}-{extra}', extra, 'bb')}"
        for i in range(4)
        for extra in (3, 14, 22)
    ]
    short = [
        "a b",
        "A\tb\n",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        "",
        " ",
        None,
    ]
    all_texts = [
        *near_dups,
        *chain,
        *threshold_cases,
        *shared_prefix,
        *templated,
        *short,
        *[base.upper()] * 30,
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_across_blocks_and_tiles(spark, texts, monkeypatch):
    monkeypatch.setattr("orderlake.llm.shingles.BLOCK_SHINGLES", 1_500)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts).repartition(3), SimilarityConfig(tile_seats=7)
    )
    assert_same_rows(collect_tuples(groups_df), expected_groups(dict(enumerate(texts))))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, texts):
    first_id_by_set = {
        shingles(text): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = links_among(
        dict(
            sorted(
                (doc_id, shingle_set) for shingle_set, doc_id in first_id_by_set.items()
            )
        )
    )
    pairs = collect_tuples(
        find_similar_pairs(documents(spark, texts), SimilarityConfig(tile_seats=40))
    )
    assert sorted(row[:3] for row in pairs) == sorted(
        (*pair, overlap) for pair, overlap in expected.items()
    )
    assert min(row[3] for row in pairs) == 0.8


@settings(deadline=None, database=None, max_examples=300)
@given(
    records=st.lists(
        st.tuples(st.sets(st.integers(0, 24), max_size=9), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    percent=st.sampled_from([50, 80, 85]),
)
def test_candidate_filters_have_no_false_negatives(records, percent):
    shared_tokens = [sorted(set(range(25)) - excluded) for excluded, _ in records]
    sets = [
        {*tokens, *((i, j) for j in range(records[i][1]))}
        for i, tokens in enumerate(shared_tokens)
    ]
    zeros = [0] * len(sets)
    cell = {
        "tokens": shared_tokens,
        "size": list(map(len, sets)),
        "seat": range(len(sets)),
        "tile": zeros,
        "host": zeros,
    }
    cell = jaccard._sort_by_size(pa.table(cell))
    record_ids = cell["seat"].to_pylist()
    actual = [
        (tuple(sorted((record_ids[probe], record_ids[match]))), overlap)
        for probe, matches, overlaps in jaccard._find_cell_links(cell, percent)
        for match, overlap in zip(matches, overlaps)
    ]
    assert sorted(actual) == sorted(links_among(dict(enumerate(sets)), percent).items())


def test_corpus_near_duplicates_match_brute_force(spark, medium_dir):
    texts = dict(
        collect_tuples(read_corpus(spark, medium_dir, "documents"), "doc_id", "text")
    )
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, medium_dir)),
        expected_groups(texts),
    )


def test_templated_pages_are_collapsed_before_comparison(spark):
    texts = [f"{generate_text('template', 60)} number{i}" for i in range(20_000)]
    with patch.object(jaccard, "_cells", wraps=jaccard._cells) as cells_spy:
        groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert set(collect_tuples(groups_df, "component_id", "n_links")) == {(0, 19_999)}
    assert cells_spy.call_args.args[0].count() < 10


def test_repeated_rows_are_deduplicated_before_join(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (7, f"{ORDINARY} end", "aa", "web", 0),
            *[(None, ORDINARY, "aa", "web", 0)] * 500,
        ],
    )
    with patch.object(
        jaccard, "rare_first_sets", wraps=jaccard.rare_first_sets
    ) as rare_first_sets_spy:
        assert (
            collect_tuples(find_near_duplicate_groups(docs), "component_id", "n_links")
            == [(7, 500)] * 501
        )
    assert rare_first_sets_spy.call_args.args[0].count() == 2
    assert collect_tuples(drop_near_duplicates(docs), "doc_id") == [(7,)]


def test_long_texts_are_compared_without_truncation(spark):
    texts = [
        VERY_LONG,
        f"changed {VERY_LONG}",
        VERY_LONG[: len(VERY_LONG) // 2] + generate_text("other", 200_000),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert sorted(collect_tuples(groups_df, "doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_edge_case_rows(odd_docs):
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, None, None, -(2**63), 2**63 - 1)
    ]
    actual = collect_tuples(
        find_near_duplicate_groups(odd_docs), "doc_id", "component_id", "n_links"
    )
    assert_same_rows(actual, [*singletons, (4, 4, 1), (4, 4, 1)])
    assert_same_rows(
        collect_tuples(drop_near_duplicates(odd_docs)),
        collect_tuples(odd_docs.distinct()),
    )


def test_empty_tables(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == []
        == find_similar_pairs(no_docs).collect()
    )
