"""Tests that pieces match the tokenizer's ids and that best-fit packing places them contiguously in few sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.packing import LANE_STRIDE, OpenBins, assemble_sequences, pack_pieces
from orderlake.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from orderlake.schemas import BIGINT, INT, columns
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.texts import EDGE_CASE_DOCUMENTS, SYLLABLES, documents, generate_text

PIECES_SCHEMA = columns(doc_id=BIGINT, piece=INT, length=BIGINT)


def expected_pieces(texts, capacity, vocabulary=queries.VOCABULARY):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                chunk := ids[start : start + capacity]
            ), chunk.tobytes()


def count_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_uses_best_fit_bin_and_closes_fullest_bin():
    bins = OpenBins(capacity=10, max_open=2)
    assert [bins.place(length) for length in (6, 7, 2, 8, 1, 4)] == [
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
        (2, 8),
        (0, 6),
    ]


@settings(database=None)
@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_lookup_matches_linear_scan_of_open_bins(lengths, max_open):
    bins, fill_levels = OpenBins(12, max_open), []
    for length in lengths:
        offset = max(
            (level for level in fill_levels if level + length <= 12), default=0
        )
        if offset or len(fill_levels) == max_open:
            fill_levels.remove(offset or max(fill_levels))
        if offset + length < 12:
            fill_levels.append(offset + length)
        assert bins.place(length)[1] == offset


@pytest.mark.parametrize(
    ("vocabulary", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_full_text_tokenization(spark, vocabulary, word_by_word):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0'sΣİ1.é",
        "\N{COMBINING ACUTE ACCENT}",
        "'ll",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
    ] + ["a " * 7, "a " * 8]
    texts += ["~ a~ ~~", *(generate_text(0, 3_000, lang) for lang in SYLLABLES)]
    actual = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(vocabulary), 1, 8, word_by_word
    )
    assert sorted(collect_tuples(actual)) == list(
        expected_pieces(enumerate(texts), 8, vocabulary)
    )


def test_multi_lane_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 30 if doc_id % 3 == 0 else rng.randint(1, 100))
        for doc_id in range(12_000)
    ]
    pieces = create_df(spark, PIECES_SCHEMA, rows)
    packed = pack_pieces(pieces, 100, open_bins=128).toArrow()
    assert (
        count_sequences(packed, 100) < 1.04 * sum(length for *_, length in rows) / 100
    )
    assert (
        len(
            {
                sequence_id // LANE_STRIDE
                for (sequence_id,) in collect_tuples(packed, "sequence_id")
            }
        )
        > 3
    )
    assert sorted(collect_tuples(packed)) == sorted(
        collect_tuples(pack_pieces(pieces.repartition(5), 100, open_bins=128))
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = [generate_text(seed, seed) for seed in range(15)]
    pieces = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(queries.VOCABULARY), 1, 64
    )
    actual = {}
    for _, length, ids, doc_ids, offsets in collect_tuples(
        assemble_sequences(pack_pieces(pieces, 64))
    ):
        actual |= {
            doc_id: ids[4 * start : 4 * end]
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
        }
    assert actual == {
        doc_id: ids for doc_id, *_, ids in expected_pieces(enumerate(texts), 64)
    }


def test_corpus_matches_tokenizer_and_packs_near_lower_bound(spark, medium_dir):
    texts = collect_tuples(
        read_corpus(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(texts, 4096)
    ]
    packed = queries.packed_pieces(spark, medium_dir).toArrow()
    assert_same_rows([row[:5] for row in collect_tuples(packed)], expected)
    assert count_sequences(packed, 4096) <= math.ceil(
        1.005 * sum(piece[3] for piece in expected) / 4096
    )


def test_edge_case_rows(odd_docs, with_clashes):
    packed = pack_pieces(
        with_clashes(queries.training_pieces(odd_docs)), 4096
    ).toArrow()
    expected = list(expected_pieces([row[:2] for row in EDGE_CASE_DOCUMENTS], 4096))
    assert_same_rows([row[:5] for row in collect_tuples(packed)], expected)
    assert count_sequences(packed, 4096) < len(expected)
    assert set(collect_tuples(packed, "lane", "wave", "row")) == {("extra",) * 3}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_empty_tables(no_docs):
    assert pack_pieces(queries.training_pieces(no_docs), 4096).collect() == []
