"""Text quality filters based on repetition counts and distance from per-language reference distributions.

A language reference holds the typical frequencies of character classes and of the most common words. Keyword lists,
all-caps text, tables and symbol noise have a large Jensen-Shannon distance from every reference. Short texts can have
a large distance by chance, so each check requires a minimum length and allows for sampling noise above it.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    distinct,
    map_chunks,
    apply_text_kernel,
    to_struct_array,
)
from orderlake.llm.families import families, compute_family_key
from orderlake.llm.words import TokenizedTexts, lookup_indices, hash_windows
from orderlake.support.scratch import materialize

CHAR_CLASSES = (
    "space",
    "symbol",
    "pause",
    "emphasis",
    "lower",
    "upper",
    "caseless",
    "digit",
    "other",
)
# The first four classes list their characters explicitly; the rest are assigned by Unicode category.
CHARS_BY_CLASS = {
    "space": " \t\n\v\f\r",
    "symbol": "#*$%&|<>",
    "pause": ".,;:、。，",
    "emphasis": "!?¡¿！？",
}
CLASS_BY_UNICODE_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
}
REPEAT_WINDOW = 5
MAX_LANGUAGES = 1_000
SHARE_STEPS = 2_000
FULL_WEIGHT_WORDS = 500
# A duplicate family is large if it exceeds this fraction of a language's texts, so each language has fewer than 100.
LARGE_FAMILY_SHARE = 0.01
# Use integer weights so that sums do not depend on row order.
TEXT_WEIGHT = 2**16

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """A language's relative frequencies of `CHAR_CLASSES` and common `words`, with a final bin for all other words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DistanceLimit:
    """A distance threshold of `sqrt(distance² + noise / length)`, applied to samples of at least `min_length`."""

    distance: float
    min_length: int
    noise: float

    def used_by(self, distance: Column, length: Column) -> Column:
        """Return the squared ratio of distance to threshold: above 1 if the sample fails, 0 if it is not checked."""
        ratio = F.try_divide(
            distance * distance,
            self.distance**2 + F.try_divide(F.lit(self.noise), length),
        )
        return F.zeroifnull(F.when(length >= self.min_length, ratio))


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds.

    The character and word distance ratios may each reach 1, but their sum must not exceed `max_joint_use`, because
    normal prose is rarely an outlier on both.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DistanceLimit = DistanceLimit(distance=0.15, min_length=40, noise=18.0)
    words: DistanceLimit = DistanceLimit(distance=0.25, min_length=30, noise=5.0)
    max_joint_use: float = 1.5


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `doc_id`, the full-text metrics in `METRICS_SCHEMA`, `base_failed` and `kept` per row, without a shuffle.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by repeated 5-grams. `base_failed` flags texts that are too short or too
    repetitive. Other texts are `kept` unless a distance to the nearest reference exceeds its threshold, or the two
    distances together exceed the joint threshold. Ties between references go to the first one.

    Null and empty texts get zero counts and null distances, and fail. Without references, all distances are null
    and only the base rules apply. Duplicate rows and null ids are evaluated like any other row, extra columns are
    ignored, and empty input produces empty output.
    """
    metrics = apply_text_kernel(
        lambda texts: _compute_metrics(texts, references), "text", METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    char_ratio = rules.characters.used_by(F.col("char_distance"), F.col("word_chars"))
    word_ratio = rules.words.used_by(F.col("word_distance"), n_words)
    is_outlier = (
        (char_ratio > 1)
        | (word_ratio > 1)
        | (char_ratio + word_ratio > rules.max_joint_use)
    )
    doc_metrics = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_outlier)}
    )


def fit_references(
    docs: DataFrame, n_common_words: int = 24, min_documents: int = 5
) -> list[LanguageReference]:
    """Fit a reference on all documents of each `lang` with at least `min_documents` texts. Null `lang` maps to `und`.

    Common words are ranked by document frequency, and reference frequencies are medians over documents, so the fit
    is robust to a minority of low-quality texts. Each large family of exact or near duplicates has the total weight
    of one text, regardless of its size.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(
        F.col("text").rlike(r"\S")
    )
    large_families = _count_large_families(texts)
    common_words = _find_common_words(texts, large_families, n_common_words)
    return [
        LanguageReference(
            lang, class_freqs.tolist(), common_words[lang], word_freqs.tolist()
        )
        for lang, medians in _compute_median_frequencies(
            texts, large_families, common_words, min_documents
        ).collect()
        for class_freqs, word_freqs in [
            map(_normalize_counts, np.split(np.array(medians), [len(CHAR_CLASSES)]))
        ]
    ]


def jensen_shannon_distance(freqs: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of `freqs` and the `reference` distribution."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    divergence = (
        entropy((freqs + reference) / 2) - (entropy(freqs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


@dataclass(frozen=True)
class _LargeFamilyCounts:
    """The number of texts in each large duplicate family, keyed by language and family."""

    sizes: Mapping[tuple[str, int], int]

    def weights(self, langs: Sequence[str], words: TokenizedTexts) -> np.ndarray:
        sizes = np.array(
            [self.sizes.get(key, 1) for key in zip(langs, families(words).tolist())],
            np.int64,
        )
        return np.maximum(TEXT_WEIGHT // sizes, 1)


def _count_large_families(texts: DataFrame) -> _LargeFamilyCounts:
    sizes = materialize(
        texts.withColumn("family", compute_family_key("text"))
        .groupBy("family", "lang")
        .count(),
        "families",
    )
    lang_totals = sizes.groupBy("lang").agg(F.sum("count").alias("total"))
    if lang_totals.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    is_large = F.col("count") > F.greatest(
        LARGE_FAMILY_SHARE * F.col("total"), F.lit(1)
    )
    large_families = (
        sizes.join(F.broadcast(lang_totals), "lang").where(is_large).collect()
    )
    return _LargeFamilyCounts(
        {(row.lang, row.family): row["count"] for row in large_families}
    )


def _find_common_words(
    texts: DataFrame, large_families: _LargeFamilyCounts, n_common_words: int
) -> dict[str, list[str]]:
    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts.of(batch["text"]).folded()
        langs = batch["lang"].dictionary_encode()
        vocab_size = max(len(words.vocabulary), 1)
        rows, codes = np.divmod(
            distinct(words.rows * vocab_size + words.codes), vocab_size
        )
        keys, inverse = np.unique(
            langs.indices.to_numpy().astype(np.int64)[rows] * vocab_size + codes,
            return_inverse=True,
        )
        weights = np.bincount(
            inverse, large_families.weights(langs.to_pylist(), words)[rows]
        ).astype(np.int64)
        lang = langs.dictionary.take(keys // vocab_size)
        word = words.vocabulary.take(keys % vocab_size)
        return {"lang": lang, "word": word, "weight": weights}

    return dict(
        map_chunks(
            texts, count_doc_frequencies, "lang string, word string, weight long"
        )
        .groupBy("word", "lang")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
            ),
        )
        .where(F.col("place") <= n_common_words)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"])
        .collect()
    )


def _compute_median_frequencies(
    texts: DataFrame,
    large_families: _LargeFamilyCounts,
    common_words: dict[str, list[str]],
    min_documents: int,
) -> DataFrame:
    """Compute each language's median character class and word bin frequencies, weighted by text length.

    The median aggregate keeps one counter per distinct value, so frequencies are quantized to `SHARE_STEPS` steps.
    """

    def compute_frequencies(batch: pa.RecordBatch) -> dict:
        lang_batches = []
        for lang in batch["lang"].unique().to_pylist():
            chunk = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = TokenizedTexts.of(chunk)
            folded = words.folded()
            freqs = np.hstack(
                [
                    _normalize_counts(_count_char_classes(chunk)),
                    _compute_word_frequencies(folded, common_words[lang]),
                ]
            )
            weights = words.counts().clip(
                max=FULL_WEIGHT_WORDS
            ) * large_families.weights([lang] * len(chunk), folded)
            columns = {
                "lang": pa.repeat(lang, freqs.size),
                "bin": np.tile(np.arange(freqs.shape[1]), len(chunk)),
                "share": np.rint(SHARE_STEPS * freqs).astype(np.int64).ravel(),
                "weight": np.repeat(weights, freqs.shape[1]),
            }
            lang_batches.append(pa.record_batch(columns))
        return {
            name: pa.concat_arrays([lang_batch[name] for lang_batch in lang_batches])
            for name in columns
        }

    return (
        map_chunks(
            texts.where(F.col("lang").isin(*common_words)),
            compute_frequencies,
            "lang string, bin long, share long, weight long",
        )
        .groupBy("share", "bin", "lang")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("texts"))
        .groupBy("bin", "lang")
        .agg(
            F.percentile("share", 0.5, F.col("weight")).alias("share"),
            F.sum("texts").alias("texts"),
        )
        .where(F.col("texts") >= min_documents)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("bin", "share")))["share"])
        .orderBy("lang")
    )


def _compute_metrics(
    texts: pa.Array, references: Sequence[LanguageReference]
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    class_counts = _count_char_classes(texts)
    return to_struct_array(
        n_words=words.counts(),
        word_chars=class_counts.sum(axis=1)
        - class_counts[:, CHAR_CLASSES.index("space")],
        n_symbols=class_counts[:, CHAR_CLASSES.index("symbol")],
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        **_find_nearest_reference(words, class_counts, references),
    )


def _find_nearest_reference(
    words: TokenizedTexts,
    class_counts: np.ndarray,
    references: Sequence[LanguageReference],
) -> dict[str, pa.Array]:
    folded = words.folded()
    class_freqs = _normalize_counts(class_counts)
    nearest = np.zeros(words.n_texts, np.int64)
    best_distances = np.full((2, words.n_texts), np.inf)
    for index, reference in enumerate(references):
        char_distance = jensen_shannon_distance(
            class_freqs, np.array(reference.class_shares)
        )
        word_distance = jensen_shannon_distance(
            _compute_word_frequencies(folded, reference.words),
            np.array(reference.word_shares),
        )
        is_closer = char_distance + word_distance < best_distances.sum(axis=0)
        nearest[is_closer], best_distances[:, is_closer] = index, (
            char_distance[is_closer],
            word_distance[is_closer],
        )
    null_mask = (words.counts() == 0) | np.isinf(best_distances[0])
    langs = pa.array([reference.lang for reference in references], pa.string())
    return {
        "nearest_lang": langs.take(pa.array(nearest, mask=null_mask)),
        "char_distance": pa.array(best_distances[0], mask=null_mask),
        "word_distance": pa.array(best_distances[1], mask=null_mask),
    }


def _compute_word_frequencies(
    words: TokenizedTexts, common_words: Sequence[str]
) -> np.ndarray:
    """Return each text's relative frequencies of `common_words`, with a final bin for all other words."""
    n_bins = len(common_words) + 1
    bins = (
        lookup_indices(words.vocabulary, pa.array(common_words, pa.string())) % n_bins
    )
    return _normalize_counts(
        _build_histograms(words.rows, bins[words.codes], words.n_texts, n_bins)
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = CHAR_CLASSES.index(_classify_char(chr(code_point)))
    rows = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return _build_histograms(
        rows, class_lookup.astype(np.int8)[code_points], len(texts), len(CHAR_CLASSES)
    )


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    default_class = CLASS_BY_UNICODE_CATEGORY.get(
        category
    ) or CLASS_BY_UNICODE_CATEGORY.get(category[0], "other")
    return next(
        (name for name, members in CHARS_BY_CLASS.items() if character in members),
        default_class,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    keys = np.sort((lines.rows << 32 | lines.codes)[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_windows(words.hashes(), range(REPEAT_WINDOW))[
        starts
    ] + words.rows[starts].astype(np.uint64)
    _, inverse, occurrences = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[starts[occurrences[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return np.bincount(words.rows[is_repeated], minlength=words.n_texts)


def _build_histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
