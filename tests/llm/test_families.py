"""Test that duplicates share a family key and that a text's key is independent of the rest of its batch."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.families import families, compute_family_key
from orderlake.llm.words import TokenizedTexts
from tests.helpers import collect_tuples
from tests.llm.texts import generate_text, replace_words


def compute_families(texts):
    return families(TokenizedTexts.of(pa.array(texts, pa.string())).folded()).tolist()


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab .", max_size=20)))
def test_family_key_is_independent_of_batch(texts):
    assert compute_families(texts) == [compute_families([text])[0] for text in texts]


def test_family_key_groups_most_near_duplicates_and_separates_unrelated_texts():
    near_duplicate_keys = compute_families(
        [replace_words(generate_text(0, 300), [index]) for index in range(300)]
    )
    assert max(Counter(near_duplicate_keys).values()) > 270
    assert (
        len(set(compute_families([generate_text(seed, 300) for seed in range(300)])))
        == 300
    )


def test_edge_case_rows(odd_docs):
    sizes = Counter(
        family
        for (family,) in collect_tuples(odd_docs.select(compute_family_key("text")))
    )
    assert sorted(sizes.values()) == [1, 1, 1, 1, 2, 4]
