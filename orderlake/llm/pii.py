"""Detect and redact PII using weak supervision (Ratner et al., "Data programming", 2016).

Regex, gazetteer and context labeling functions vote on candidate spans. Spark counts each combination of votes across
the corpus. From those counts, expectation-maximisation estimates each labeling function's accuracy without labelled
data, and the inferred labels train a logistic regression span classifier. The classifier is applied as a Spark
expression, so no Python runs on the executors and no text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.expressions import bind_once, prefix_scan
from orderlake.llm.pii_signals import (
    BASE_PII_KINDS,
    PII_KINDS,
    LABELING_FUNCTIONS,
    FEATURE_FUNCTIONS,
    find_candidates,
)

# Prior for each labeling function: this many pseudo-votes at this accuracy, which dominate when evidence is sparse.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.8
MAX_ACCURACY = 0.99
EM_STEPS, NEWTON_STEPS, RIDGE = 200, 25, 0.1


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeling function accuracies, and classifier weights per labeling function, feature and PII kind."""

    reliability: Mapping[str, float]
    weights: Mapping[str, float]

    def spans(self, text: Column) -> Column:
        """Return an array of PII spans (`kind`, `start`, exclusive `end`), ordered by kind and then by start.

        Offsets are in code points. The array includes every valid email address, IP address, card number and
        international phone number, plus candidates of other kinds that the classifier accepts.
        """
        signal_weights = F.lit(
            [self.weights[name] for name in (*LABELING_FUNCTIONS, *FEATURE_FUNCTIONS)]
        )
        kind_weights = F.create_map(
            *[
                F.lit(item)
                for kind in PII_KINDS
                for item in (kind.name, self.weights[kind.name])
            ]
        )

        def is_pii(span: Column) -> Column:
            terms = F.zip_with(
                F.concat(span["votes"], span["traits"]),
                signal_weights,
                lambda x, weight: x * weight,
            )
            logit = F.aggregate(terms, kind_weights[span["kind"]], add)
            return F.when(span["kind"].isin(*BASE_PII_KINDS), span["valid"]).otherwise(
                logit > 0
            )

        accepted = F.filter(find_candidates(text), is_pii)
        return F.transform(
            accepted, lambda span: span.dropFields("valid", "votes", "traits")
        )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` found in the full text of every row.

    Null and empty texts have no spans. Spans of different kinds may overlap. Duplicate rows and null ids get no
    special handling, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", model.spans(F.col("text")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans merge and use the first one's kind."""

    def rebuild_text(
        sorted_spans: Column, running_max_end: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_end, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        tail = slice_text(F.element_at(running_max_end, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), tail
        )

    def replace_spans(sorted_spans: Column) -> Column:
        bindings = F.struct(
            prefix_scan(sorted_spans["end"], F.greatest).alias("reach"),
            F.split(text, "").alias("characters"),
        )
        redacted = bind_once(
            bindings,
            lambda bound: rebuild_text(
                sorted_spans, bound["reach"], bound["characters"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return bind_once(F.array_sort(sortable_spans), replace_spans)


def fit_pii(docs: DataFrame) -> PiiModel:
    """Fit a model on all candidate spans in `docs`. If there are none, the model detects only the base kinds.

    The driver collects one row per combination of `kind`, `votes` and `traits`, regardless of corpus size.
    """
    pattern_counts = (
        docs.select(F.inline_outer(find_candidates(F.col("text"))))
        .groupBy("kind", "votes", "traits")
        .count()
    )
    patterns = sorted(row for row in pattern_counts.collect() if row.kind)
    feature_names = [
        *LABELING_FUNCTIONS,
        *FEATURE_FUNCTIONS,
        *(kind.name for kind in PII_KINDS),
    ]
    features = [
        [*row.votes, *row.traits, *(row.kind == kind.name for kind in PII_KINDS)]
        for row in patterns
    ]
    features = np.array(features, float).reshape(-1, len(feature_names))
    counts = np.array([row["count"] for row in patterns], float)

    accuracy, posterior = estimate_reliability(
        features[:, : len(LABELING_FUNCTIONS)], counts
    )
    # Log-scale the counts so that one frequent, easy pattern does not dominate the rare ones.
    weights = _fit_logistic_regression(
        features, posterior > 0.5, np.abs(2 * posterior - 1) * np.log1p(counts)
    )
    return PiiModel(
        dict(zip(LABELING_FUNCTIONS, accuracy.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and each row's positive-class posterior (Dawid and Skene, 1979)."""
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    # Rows with a single vote carry no information about accuracy and would only slow convergence.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    for _ in range(EM_STEPS):
        posterior = _sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracy = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        accuracy = accuracy.clip(0.5, MAX_ACCURACY)
    return accuracy, posterior


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    ridge = RIDGE * np.eye(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + ridge @ weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
