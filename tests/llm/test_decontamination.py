"""Test that benchmark passages are detected despite word substitutions and that coincidental matches are ignored."""

import re
from itertools import combinations

import pytest

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.decontamination import (
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    ORDINARY,
    VERY_LONG,
    documents,
    generate_text,
    replace_words,
)

ITEM = generate_text("item", 40)
SHORT_ITEM = generate_text("short", 8)


def embed_in_document(passage):
    return f"{generate_text('before', 25, 'bb')} {passage} {generate_text('after', 25, 'bb')}"


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(7, ITEM), (8, SHORT_ITEM), (9, "ka ro mi"), (10, None), (11, "")],
    )


@pytest.mark.parametrize(("n_words", "n_replaced"), [(13, 2), (16, 3)])
def test_seed_masks_tolerate_substitutions_at_any_position(n_words, n_replaced):
    shifted_masks = [
        int(mask, 2) << shift
        for mask in SEED_MASKS
        for shift in range(n_words - len(mask) + 1)
    ]
    for replaced_positions in combinations(range(n_words), n_replaced):
        assert any(
            not mask & sum(1 << position for position in replaced_positions)
            for mask in shifted_masks
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("filter_bits", [2**28, 64])
def test_finds_overlaps_with_offsets(spark, benchmark, monkeypatch, filter_bits):
    monkeypatch.setattr("orderlake.llm.decontamination.MAX_FILTER_BITS", filter_bits)
    words = ITEM.split()
    expected = {
        ITEM: (7, 0, 0, 40, 40),
        embed_in_document(ITEM.upper().replace(" ", " | ")): (7, 25, 0, 40, 40),
        embed_in_document(replace_words(ITEM, range(2, 36, 3))): (7, 25, 0, 40, 28),
        embed_in_document(replace_words(ITEM, range(3, 36, 4))): (7, 25, 0, 40, 31),
        " ".join(words[27:]): (7, 0, 27, 13, 13),
        embed_in_document(SHORT_ITEM): (8, 25, 0, 8, 8),
        embed_in_document(" ".join(words[10:22])): None,
        embed_in_document(" ".join(reversed(words))): None,
        embed_in_document("ka ro mi"): None,
    }
    actual = collect_tuples(
        find_overlaps(documents(spark, expected), benchmark).drop("row_key")
    )
    assert sorted(actual) == [
        (doc_id, *overlap)
        for doc_id, overlap in enumerate(expected.values())
        if overlap
    ]


def test_overlap_spans_short_insertions_and_deletions(spark, benchmark):
    def make_doc(*parts):
        return embed_in_document(
            " ".join(
                part if isinstance(part, str) else " ".join(ITEM.split()[part])
                for part in parts
            )
        )

    expected = {
        make_doc(slice(0, 8), "well", slice(8, 16)): (7, 25, 0, 17, 16),
        make_doc(slice(0, 8), slice(11, 19)): (7, 25, 0, 16, 16),
        make_doc(slice(20, 26), "so to say", slice(26, 32), slice(33, 39)): (
            7,
            25,
            20,
            21,
            18,
        ),
        make_doc(slice(0, 6), "well", slice(6, 12)): None,
        make_doc(slice(0, 8), "and then much later", slice(8, 16)): None,
        make_doc(slice(0, 8), slice(20, 28)): None,
        make_doc(slice(8, 16), slice(0, 8)): None,
        make_doc(slice(0, 8), slice(0, 8)): None,
        make_doc(slice(0, 8), slice(5, 12)): None,
    }
    actual = collect_tuples(
        find_overlaps(documents(spark, expected), benchmark).drop("row_key")
    )
    assert sorted(actual) == [
        (doc_id, *overlap)
        for doc_id, overlap in enumerate(expected.values())
        if overlap
    ]


def test_overlap_does_not_cross_document_boundaries(spark, benchmark):
    chunks = [" ".join(ITEM.split()[start : start + 10]) for start in range(0, 40, 10)]
    assert find_overlaps(documents(spark, chunks).coalesce(1), benchmark).isEmpty()


def test_corpus_contamination_matches_brute_force_13_gram_search(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*[words[shift:] for shift in range(13)]))

    ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_corpus(spark, medium_dir, "benchmark").collect()
        )
    )
    docs = read_corpus(spark, medium_dir, "documents").collect()
    expected = [
        (row.doc_id, not ngrams.isdisjoint(extract_ngrams(row.text))) for row in docs
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        collect_tuples(
            queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
        ),
        expected,
    )


def test_edge_case_rows(spark, odd_docs, with_clashes):
    items = [
        (6, ORDINARY),
        (5, ORDINARY),
        (5, ORDINARY),
        (None, " ".join(VERY_LONG.split()[-20:])),
        (None, None),
    ]
    benchmark = with_clashes(create_df(spark, BENCHMARK_SCHEMA, items))
    actual = collect_tuples(flag_contamination(odd_docs, benchmark))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        [row for row in actual if row[1]],
        [(4, True, 2, 5, 80)] * 2 + [(-(2**63), True, 1, None, 20)],
    )
    clean_rows = [
        row for row in collect_tuples(odd_docs) if row[1] not in (ORDINARY, VERY_LONG)
    ]
    assert_same_rows(collect_tuples(drop_contaminated(odd_docs, benchmark)), clean_rows)


def test_empty_tables(spark, no_docs, benchmark):
    assert flag_contamination(no_docs, benchmark).collect() == []
    assert collect_tuples(
        flag_contamination(documents(spark, [ITEM]), benchmark.limit(0))
    ) == [(0, False, 0, None, 0)]
