"""Tests that base PII spans match the baseline regexes and weak supervision adds more. All PII here is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.pii import estimate_reliability, find_pii, fit_pii, redact
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
REDACTION_CASES = {
    "\N{GRINNING FACE} a.b@example.org, 10.0.0.1\N{GRINNING FACE}": "\N{GRINNING FACE} [EMAIL], [IP]\N{GRINNING FACE}",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "+1 (555) 555-0100 and +12.34.56.78 9 overlap": "[PHONE] and [PHONE] overlap",
    "call me on 030 1234 5678 or (212) 555-0199": "call me on [LOCAL_PHONE] or [LOCAL_PHONE]",
    "+1 (555) 555-0100 4111111111111111 and 378282246310005": "[OTHER_PHONE] [OTHER_CARD] and [OTHER_CARD]",
    "SSN: 219-09-9999.": "SSN: [NATIONAL_ID].",
    "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
    'password = "notARealSecret12345"': 'password = "[SECRET]"',
    "thanks to Maria Schmidt and to Dr. Zorblat Quenn.": "thanks to [PERSON] and to Dr. [PERSON].",
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef",
    "order 123 456 7890 has shipped",
    "logged at 1700000000009",
    "the General Public License of New York",
    "The The The and Green Valley",
    "release 1.2.3.456 and part 000-12-3456",
]


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(documents(spark, [*REDACTION_CASES, *NON_PII_TEXTS] * 3))


def redacted(docs, model):
    return dict(
        collect_tuples(
            docs.select(
                "text",
                redact(F.col("text"), model.spans(F.col("text"))).alias("redacted"),
            )
        )
    )


def test_base_spans_match_baseline_on_random_fragments(spark, model):
    rng = random.Random(0)
    fragments = [
        *"+-.@ (a0é\n",
        "1.2",
        "255",
        "256",
        "007",
        "x@y.z",
        "+49 30",
        "4111 1111",
        "11111111",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)]
    actual = sorted(collect_tuples(find_pii(documents(spark, texts), model)))
    expected = list(map(base_spans, texts))
    assert [
        [tuple(span.values()) for span in spans if span["kind"] in BASELINE_DETECTORS]
        for _, spans in actual
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(BASELINE_DETECTORS)


def test_classifier_adds_spans_without_false_positives(spark, model):
    actual = redacted(documents(spark, [*REDACTION_CASES, *NON_PII_TEXTS]), model)
    assert actual == REDACTION_CASES | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_estimates_reliability_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < accuracy, 1, -1)
        * (rng.random((20_000, 5)) < 0.7)
    )
    estimate, posterior = estimate_reliability(votes, np.ones(len(votes)))
    assert estimate == pytest.approx(accuracy, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    assert (
        np.mean((posterior > 0.5) == is_positive)
        > np.mean((votes.sum(axis=1) > 0) == is_positive) + 0.03
    )


def test_corpus_matches_brute_force_without_python_udfs_or_shuffle(spark, medium_dir):
    result = queries.personal_data(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    texts = dict(
        collect_tuples(read_corpus(spark, medium_dir, "documents"), "doc_id", "text")
    )
    for doc_id, *counts, digest, spans in collect_tuples(result):
        expected = base_spans(texts.pop(doc_id))
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in BASELINE_DETECTORS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
    assert not texts


def test_handles_very_long_runs_and_many_spans(spark, model):
    expected = {
        "a" * 500_000 + " @ " + "7" * 500_000: "a" * 500_000 + " @ " + "7" * 500_000,
        "a@b" + ".c" * 200_000: "[EMAIL]",
        "é a@b.cd " * 20_000: "é [EMAIL] " * 20_000,
    }
    assert redacted(documents(spark, expected), model) == expected


def test_edge_case_rows(odd_docs):
    model = fit_pii(odd_docs)
    assert_same_rows(
        collect_tuples(find_pii(odd_docs, model)),
        [(doc_id, []) for doc_id, *_ in EDGE_CASE_DOCUMENTS],
    )
    assert all(before == after for before, after in redacted(odd_docs, model).items())


def test_empty_tables(spark, no_docs):
    untrained = fit_pii(no_docs)
    assert find_pii(no_docs, untrained).collect() == []
    assert list(
        redacted(documents(spark, ["John Smith: a@b.cd"]), untrained).values()
    ) == ["John Smith: [EMAIL]"]
