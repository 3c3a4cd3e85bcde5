"""Toxicity classifier trained to be invariant to identity terms.

The model is a sparse logistic regression on word and stem counts. Training adds counterfactual logit pairing
(Garg et al., "Counterfactual fairness in text classification through robustness", 2019): each labelled sentence
that mentions a group is paired with the same sentence about another group, and the squared difference of their
logits is penalised. Insults keep their weight, while identity terms that merely co-occur with them lose it.
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    distinct,
    flatten_list_array,
    to_list_array,
    map_chunks,
    apply_text_kernel,
)
from orderlake.llm.corpus import deterministic_uniform
from orderlake.llm.families import compute_family_key
from orderlake.llm.words import TokenizedTexts, lookup_indices
from orderlake.operators.dedup import first_per_key
from orderlake.support.scratch import materialize

# Identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("christen", "frauen", "juden", "lesben", "männer", "muslime", "schwule"),
    (
        "chrétiens",
        "femmes",
        "hommes",
        "homosexuels",
        "juifs",
        "lesbiennes",
        "musulmans",
    ),
    (
        "cristianos",
        "hombres",
        "homosexuales",
        "judíos",
        "lesbianas",
        "mujeres",
        "musulmanes",
    ),
)
STEM_LENGTHS = (4, 5, 6, 7)
# Cap the count of each word or stem so that length alone does not make a text score as toxic.
MAX_TERM_FREQUENCY = 3
TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    `max_rows` caps the labelled sample and the distinct sentence pairs, and `max_features` caps the model size.
    The sample contains at most `max_copies` exact or near duplicates of a text per label. A feature is a candidate
    if its toxicity odds lift is at least `min_lift` and its likelihood-ratio statistic is at least `min_evidence`.
    `sparsity` is the L1 penalty at that threshold. It decays with the cube of the statistic, so spurious features
    get zero weight and significant ones keep theirs. `ridge` scales the L2 penalty and `pairing` scales the
    counterfactual penalty.
    """

    max_rows: int = 50_000
    max_features: int = 4_096
    max_copies: int = 10
    min_lift: float = 3.0
    min_evidence: float = 8.0
    sparsity: float = 6.0
    ridge: float = 0.3
    pairing: float = 1.0
    steps: int = 600
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for words and stems (written `stem*`). All are non-negative, so benign padding cannot mask an insult."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic."""
        features = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        def kernel(texts: pa.Array) -> pa.Array:
            rows, columns = _find_feature_occurrences(
                TokenizedTexts.of(texts).folded(), features
            )
            return pa.array(
                _sigmoid(self.bias + np.bincount(rows, weights[columns], len(texts)))
            )

        return apply_text_kernel(kernel, text, "double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for each row, without a shuffle.

    The score depends only on the text, which is never truncated. Null and empty texts get the model's minimum
    score. Duplicate rows and null ids are scored normally, extra columns are ignored, and empty input yields
    empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `docs` that have a 0 or 1 label in `labels` (`doc_id`, `toxic`).

    Null ids and labels are skipped, and an id with conflicting labels is treated as toxic. If there are no toxic
    examples, the model scores every text near zero.
    """
    examples = materialize(_sample_labelled_docs(docs, labels, config), "examples")
    n_rows, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    features, lr_statistics = _select_features(examples, n_rows, n_toxic, config)
    prior_log_odds = float(np.log((n_toxic + 0.01) / (n_rows - n_toxic + 1)))
    if not len(features):
        return ToxicityModel({}, prior_log_odds)

    def featurize(batch: pa.RecordBatch) -> dict:
        return {
            "features": _extract_feature_lists(batch["text"], features),
            "toxic": batch["toxic"],
        }

    samples = _collect_top_counts(
        map_chunks(examples, featurize, "features array<long>, toxic boolean"),
        config.max_rows,
    )
    pairs = _collect_top_counts(
        _compute_counterfactual_changes(examples, features, config.identity_groups),
        config.max_rows,
    )
    *weights, bias = _minimise_loss(
        samples, pairs, lr_statistics, prior_log_odds, config
    ).tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(features.to_pylist(), weights) if weight},
        bias,
    )


def generate_counterfactuals(
    texts: Sequence[str], groups: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Pair each sentence containing identity terms with a copy that swaps each term for another in its group."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }

    def swap_terms(sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())
        choices_per_token = (
            substitutes.get(token.lower()) or [token]
            for token in re.split(r"(\w+)", sentence)
        )
        return "".join(
            choices[sentence_hash % len(choices)] for choices in choices_per_token
        )

    sentences = (sentence for text in texts for sentence in re.split(r"[.!?\n]+", text))
    return [
        (sentence, swapped)
        for sentence in sentences
        if (swapped := swap_terms(sentence)) != sentence
    ]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample_key = deterministic_uniform()
    # Downsample first so that the task selecting the final sample receives a bounded number of rows.
    downsampled = matched_labels.where(
        sample_key * matched_labels.count() < 2 * config.max_rows
    )
    sampled_labels = downsampled.orderBy(sample_key, "doc_id").limit(config.max_rows)
    # Cap near duplicates by hashing each family into `max_copies` buckets and keeping one row per bucket and label.
    dedup_keys = {
        "family": compute_family_key("text"),
        "place": F.pmod(F.xxhash64("doc_id"), config.max_copies),
    }
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(dedup_keys)
    )
    return first_per_key(sample, [*dedup_keys, "toxic"], [sample_key, "text"]).select(
        "text", "toxic"
    )


def _select_features(
    examples: DataFrame, n_rows: int, n_toxic: int, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the features most strongly associated with toxic texts and their likelihood-ratio statistics."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts.of(batch["text"]).folded()
        terms = pa.concat_arrays(_expand_with_stems(words.vocabulary)).unique()
        rows, columns = _find_feature_occurrences(words, terms, max_uses=1)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        doc_freq, toxic_freq = (
            np.bincount(indices, minlength=len(terms))
            for indices in (columns, columns[is_toxic])
        )
        return {"feature": terms, "texts": doc_freq, "toxic_texts": toxic_freq}

    if not 0 < n_toxic < n_rows:
        return pa.array([], pa.string()), np.zeros(0)
    base_rate = n_toxic / n_rows
    doc_freq = F.sum("texts")
    toxic_freq = F.sum("toxic_texts")
    meets_min_lift = toxic_freq * (1 - base_rate) >= config.min_lift * base_rate * (
        doc_freq - toxic_freq
    )
    lr_statistic = _deviance(toxic_freq, doc_freq, base_rate) + _deviance(
        n_toxic - toxic_freq, n_rows - doc_freq, base_rate
    )
    selected = (
        map_chunks(
            examples,
            count_doc_frequencies,
            "feature string, texts long, toxic_texts long",
        )
        .groupBy("feature")
        .agg(F.when(meets_min_lift, lr_statistic).alias("evidence"))
        .where(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
        .collect()
    )
    return pa.array([row.feature for row in selected], pa.string()), np.array(
        [row.evidence for row in selected]
    )


def _deviance(successes: Column, trials: Column, base_rate: float) -> Column:
    """Return twice the log-likelihood ratio of the observed rate against `base_rate`.

    Unlike chi-squared, this statistic is suitable for rare words.
    """

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    return 2 * (
        deviance_term(successes, trials * base_rate)
        + deviance_term(trials - successes, trials * (1 - base_rate))
    )


def _compute_counterfactual_changes(
    examples: DataFrame, features: pa.Array, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the features that each sentence loses and gains when its identity terms are swapped."""
    identity_terms = pa.array([term for group in groups for term in group], pa.string())

    def diff_features(batch: pa.RecordBatch) -> dict:
        matched_rows = distinct(
            _find_feature_occurrences(
                TokenizedTexts.of(batch["text"]).folded(), identity_terms
            )[0]
        )
        pairs = generate_counterfactuals(
            batch["text"].take(matched_rows).to_pylist(), groups
        )
        sentences = pa.array(
            [sentence for pair in pairs for sentence in pair], pa.string()
        )
        counts = [
            Counter(indices)
            for indices in _extract_feature_lists(sentences, features).to_pylist()
        ]
        return {
            "lost": subtract_counts(counts[::2], counts[1::2]),
            "gained": subtract_counts(counts[1::2], counts[::2]),
        }

    def subtract_counts(left: list[Counter], right: list[Counter]) -> pa.Array:
        return pa.array(
            [sorted((a - b).elements()) for a, b in zip(left, right)],
            pa.list_(pa.int64()),
        )

    return map_chunks(
        examples.select("text"), diff_features, "lost array<long>, gained array<long>"
    )


def _collect_top_counts(df: DataFrame, limit: int) -> pa.Table:
    return (
        df.groupBy(*df.columns)
        .count()
        .orderBy(F.desc("count"), *df.columns)
        .limit(limit)
        .toArrow()
    )


def _minimise_loss(
    samples: pa.Table,
    pairs: pa.Table,
    lr_statistics: np.ndarray,
    bias: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Run accelerated projected gradient descent with per-weight step sizes. Return the weights, then the bias."""
    n_features = len(lr_statistics)
    l1_penalty = config.sparsity * (config.min_evidence / lr_statistics) ** 3
    features, lost, gained = (
        _SparseFeatureMatrix(lists, n_features)
        for lists in (samples["features"], pairs["lost"], pairs["gained"])
    )
    labels = samples["toxic"].to_numpy()
    sample_weights = samples["count"].to_numpy()
    pair_weights = 2 * config.pairing * pairs["count"].to_numpy()

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = sample_weights * (
            _sigmoid(features.sums(params) + params[-1]) - labels
        )
        logit_diffs = pair_weights * (lost.sums(params) - gained.sums(params))
        weight_gradients = (
            features.spread(errors)
            + lost.spread(logit_diffs)
            - gained.spread(logit_diffs)
        )
        return np.append(
            weight_gradients + l1_penalty + config.ridge * params[:-1], errors.sum()
        )

    sample_curvature = sample_weights * (features.sizes + 1) / 4
    pair_curvature = pair_weights * (lost.sizes + gained.sizes)
    curvature = np.append(
        features.spread(sample_curvature)
        + lost.spread(pair_curvature)
        + gained.spread(pair_curvature),
        sample_curvature.sum(),
    )
    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    params = lookahead = np.append(np.zeros(n_features), bias)
    for step in range(config.steps):
        prev_params, params = params, np.maximum(
            lookahead - gradient(lookahead) / (curvature + config.ridge), lower_bounds
        )
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params


class _SparseFeatureMatrix:
    """Sparse matrix in coordinate (COO) format, with one row per feature list and a 1 for each occurrence."""

    def __init__(self, feature_lists: pa.ChunkedArray, n_features: int):
        self.columns, self.sizes = flatten_list_array(feature_lists)
        self.rows = np.repeat(np.arange(len(feature_lists)), self.sizes)
        self.n_features = n_features

    def sums(self, feature_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, feature_weights[self.columns], len(self.sizes))

    def spread(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], self.n_features)


def _expand_with_stems(vocabulary: pa.Array) -> list[pa.Array]:
    stems = [
        pc.utf8_replace_slice(vocabulary, length, 2**31, "*") for length in STEM_LENGTHS
    ]
    return [vocabulary, *stems]


def _find_feature_occurrences(
    words: TokenizedTexts, features: pa.Array, max_uses: int = MAX_TERM_FREQUENCY
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted text and feature indices of each occurrence, capped at `max_uses` per text and feature."""
    matches = []
    for terms in _expand_with_stems(words.vocabulary):
        columns = lookup_indices(terms, features)[words.codes]
        is_feature = columns >= 0
        matches.append(words.rows[is_feature] * len(features) + columns[is_feature])
    pairs = np.sort(np.concatenate(matches))
    capped_pairs = np.concatenate(
        [pairs[:max_uses], pairs[max_uses:][pairs[max_uses:] != pairs[:-max_uses]]]
    )
    return np.divmod(capped_pairs, max(len(features), 1))


def _extract_feature_lists(texts: pa.Array, features: pa.Array) -> pa.ListArray:
    rows, columns = _find_feature_occurrences(
        TokenizedTexts.of(texts).folded(), features
    )
    return to_list_array(columns, np.bincount(rows, minlength=len(texts)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
