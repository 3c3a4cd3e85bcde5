"""Extract the main text of web pages by maximum-scoring subsequence (Pasternack and Roth, "Extracting article text
from the web with maximum subsequence segmentation", 2009).

Each page is tokenized into tags and runs of words. Words get positive scores and tags negative ones, using weights
fitted in Spark on labelled pages. A single linear scan then finds the contiguous region with the highest total.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_chunks, apply_text_kernel
from orderlake.llm.html_tokens import (
    AMID,
    BOUNDARY_TAGS,
    BREAK_TAGS,
    INLINE_TAGS,
    LINK_WORDS,
    SIDE_WORDS,
    TEXT_TAGS,
    WORDS,
    tokenize,
)

# Keep word scores positive so that a long text still outscores a short section wrongly marked up as the article.
MIN_WORD_SCORE = 0.05
MAX_TAG_COST = 100.0
# Tags inside an <article> element get almost no penalty, since the markup indicates that the content continues.
MAX_ARTICLE_TAG_COST = 0.01


def extract_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for each row, without a shuffle.

    The full page is parsed. Character references are decoded, and block boundaries and whitespace collapse to single
    spaces. Null, empty and wordless pages yield an empty string, and ties go to the first region. Duplicate rows and
    null ids get no special handling, extra columns are ignored, and empty input produces empty output.
    """
    text = apply_text_kernel(
        lambda chunk: pa.array(
            [main_text(page, weights) for page in chunk.to_pylist()]
        ),
        "html",
        "string",
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def fit_weights(labelled_pages: DataFrame) -> dict[str, float]:
    """Fit a weight per token kind from pages whose `html` has its content in [`content_start`, `content_end`).

    A word's weight is the probability that it is content; a tag's weight is the negated odds that it is not.
    Unseen token kinds fall back to a prior, and rows containing nulls are skipped.
    """

    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = Counter()
        for page, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            for kind, offset, text, n_words in tokenize(page):
                counts[kind, start <= offset < end] += n_words if text else 1
        kinds, is_content = (
            pa.array([key[i] for key in counts], dtype)
            for i, dtype in enumerate(["string", "bool"])
        )
        return {
            "kind": kinds,
            "inside": is_content,
            "n": pa.array(counts.values(), pa.int64()),
        }

    pages = labelled_pages.select(
        F.col("html").alias("text"), "content_start", "content_end"
    ).dropna()
    totals = (
        map_chunks(pages, count_tokens, "kind string, inside boolean, n long")
        .groupBy("kind", "inside")
        .sum("n")
    )
    counts = Counter(
        {(kind, is_content): n for kind, is_content, n in totals.collect()}
    )

    def estimate_content_prob(kind: str, prior: float) -> float:
        return (counts[kind, True] + prior) / (
            counts[kind, True] + counts[kind, False] + 1
        )

    word_priors = {WORDS: 0.9, LINK_WORDS: 0.2, SIDE_WORDS: MIN_WORD_SCORE}
    weights = {
        kind: max(estimate_content_prob(kind, prior), MIN_WORD_SCORE)
        for kind, prior in word_priors.items()
    }
    content_tags = TEXT_TAGS | {AMID + kind for kind in TEXT_TAGS | BREAK_TAGS}
    for kinds, prior in ((content_tags, 0.95), (BREAK_TAGS | BOUNDARY_TAGS, 0.01)):
        weights |= {
            kind: -min(1 / estimate_content_prob(kind, prior) - 1, MAX_TAG_COST)
            for kind in kinds
        }
    return weights


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive weak labels from pages with exactly one <article> element, treating that element as the content."""
    # Use lengths because they count code points like the tokenizer; positions from Spark's regex functions do not.
    lengths = F.transform(
        F.split("html", r"(?i)<(?=/?article[\s>])"), lambda part: F.length(part)
    )
    prefix_len = F.col("lengths")[0]
    article_len = F.col("lengths")[1]
    article_pages = pages.select("html", lengths.alias("lengths")).where(
        F.size("lengths") == 3
    )
    return article_pages.select(
        "html",
        (prefix_len + 1).alias("content_start"),
        (prefix_len + 1 + article_len).alias("content_end"),
    )


def main_text(page: str, weights: Mapping[str, float]) -> str:
    tokens = tokenize(page)
    scores = []
    article_depth = 0
    for kind, _, text, n_words in tokens:
        article_depth -= kind == "/article" and article_depth > 0
        min_tag_score = -MAX_ARTICLE_TAG_COST if article_depth else -MAX_TAG_COST
        scores.append(
            weights[kind] * n_words if text else max(weights[kind], min_tag_score)
        )
        article_depth += kind == "article"
    region = tokens[find_best_region(scores)]
    parts = (
        text or ("" if kind.lstrip(AMID + "/") in INLINE_TAGS else " ")
        for kind, _, text, _ in region
    )
    return " ".join("".join(parts).split())


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the slice of the first maximum-sum subarray (Kadane's algorithm); empty if no sum is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best, best_sum = slice(start, end), running_sum
    return best
