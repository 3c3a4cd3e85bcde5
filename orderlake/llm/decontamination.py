"""Find benchmark items in training documents with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A mask such as 1110111 hashes only the words at its 1 positions, so a seed can still match when a word has been
substituted. Item and document seeds are matched with an equi-join. Each hit gives a candidate alignment of the item
to the document, which is then verified word by word. Insertions and deletions shift the alignment, so adjacent
segments are chained. Comparison ignores case and punctuation.

A Bloom filter of the benchmark seeds prunes almost all of the corpus before the join. It has no false negatives;
a benchmark that exceeds its capacity only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_chunks,
    to_struct_array,
)
from orderlake.llm.corpus import row_key
from orderlake.llm.words import TokenizedTexts, hash_windows
from orderlake.operators.joins import lookup
from orderlake.support.scratch import materialize

# Together, these masks detect any 13-word span with two substitutions, any 16-word span with three,
# and spans with every third or fourth word substituted.
SEED_MASKS = ("111111", "1011111", "1110111", "11011011")
FILTER_BITS_PER_SEED, MAX_FILTER_BITS = 256, 2**28
# Bit offsets within a seed from which the Bloom filter probes are taken.
PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for an overlap: `min_words` matching words or, for a short item, `min_percent` of its words.

    An overlap can span up to `max_gap` consecutive inserted or deleted words if a seed matches on both sides.
    """

    min_words: int = 13
    min_percent: int = 70
    max_gap: int = 3
    masks: Sequence[str] = SEED_MASKS


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the best overlap's `item_id` and `matched_words` for each row.

    Ties are broken by lowest item id. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Duplicate rows and rows with null ids are each evaluated on their own full text. Extra columns are ignored,
    and empty input produces empty output.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("row_key", "item_id")
        .agg(F.max("matched_words").alias("matched"))
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct(-F.col("matched"), "item_id", "matched")).alias("best"),
        )
    )
    return (
        docs.select(row_key())
        .join(overlap_stats, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            F.zeroifnull("best.matched").alias("matched_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contamination` would flag, preserving all columns."""
    contaminated = materialize(
        find_overlaps(docs, benchmark, rule).select("row_key").distinct(), "leaks"
    )
    return (
        docs.select(row_key(), F.struct("*").alias("row"))
        .join(contaminated, "row_key", "anti")
        .select("row.*")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per verified overlap between an item (`item_id`, `text`) and a document (`doc_id`, `row_key`).

    Each alignment contributes the segment that maximizes matches minus substitutions, and an overlap is a chain of
    these segments. It starts at the zero-based word offsets `doc_start` and `item_start` and spans `n_words`
    document words, of which `matched_words` match. Items with fewer words than the shortest mask are too short
    to indicate contamination and never match.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    items = materialize(
        _extract_seeds(items, rule.masks).toDF(
            "item_key", "item_words", "origin", "seeds"
        ),
        "items",
    )
    item_seeds = items.select("item_key", "origin", F.inline("seeds"))
    item_seeds = item_seeds.select(
        "item_key", "seed", (F.col("origin") + F.col("place")).alias("item_place")
    )
    candidates = _extract_seeds(
        docs, rule.masks, _SeedFilter.of(item_seeds)
    ).withColumn("pattern", F.xxhash64("seeds"))
    candidates = materialize(candidates, "suspects")

    # Documents quoting the same passage share a seed pattern, so deduplicate patterns to join each only once.
    patterns = materialize(candidates.select("pattern", "seeds").distinct(), "patterns")
    hits = lookup(
        patterns.select("pattern", F.inline("seeds")), item_seeds, ["seed"], "inner"
    )
    shifts = hits.select(
        "pattern", "item_key", (F.col("place") - F.col("item_place")).alias("shift")
    ).distinct()
    alignments = materialize(
        shifts.join(items.select("item_key", "item_words"), "item_key"), "alignments"
    )
    aligned = lookup(candidates.drop("seeds"), alignments, ["pattern"], "inner")
    aligned = aligned.withColumn("shift", F.col("origin") + F.col("shift"))

    doc_offset = F.greatest(F.col("shift"), F.lit(0))
    item_offset = F.greatest(-F.col("shift"), F.lit(0))
    width = F.least(F.size("words") - doc_offset, F.size("item_words") - item_offset)
    doc_slice = F.slice("words", doc_offset + 1, width)
    item_slice = F.slice("item_words", item_offset + 1, width)
    match_scores = F.zip_with(
        doc_slice,
        item_slice,
        lambda left, right: F.when(left == right, 1).otherwise(-1),
    )
    segments = aligned.select(
        "*", F.inline(F.array(_find_best_segment(match_scores)))
    ).select(
        "row_key",
        "item_key",
        F.size("item_words").alias("item_size"),
        (doc_offset + F.col("start")).alias("doc_start"),
        (item_offset + F.col("start")).alias("item_start"),
        F.col("length").alias("n_words"),
        F.shiftright(F.col("length") + F.col("score"), 1).alias("matched_words"),
    )
    matched_words = F.col("matched_words")
    item_id = F.col("item_key.doc_id").alias("item_id")
    return (
        _chain_segments(segments.distinct(), rule.max_gap)
        .where(
            (matched_words >= rule.min_words)
            | (100 * matched_words >= rule.min_percent * F.col("item_size"))
        )
        .select(
            "row_key",
            "row_key.doc_id",
            item_id,
            "doc_start",
            "item_start",
            "n_words",
            matched_words,
        )
        .distinct()
    )


def _chain_segments(segments: DataFrame, max_gap: int) -> DataFrame:
    """Merge segments that start within `max_gap` words of the previous segment's end in both document and item.

    Words covered by both segments are counted once.
    """
    partition_cols = ["row_key", "item_key", "item_size"]
    starts = [F.col("doc_start"), F.col("item_start")]
    window = Window.partitionBy(*partition_cols).orderBy(*starts)
    gaps = [start - F.lag(start + F.col("n_words")).over(window) for start in starts]
    extends_chain = F.coalesce(F.greatest(*map(F.abs, gaps)) <= max_gap, F.lit(False))
    double_counted = F.when(extends_chain, -F.least(*gaps, F.lit(0))).otherwise(0)
    return (
        segments.withColumns(
            {
                "opens": ~extends_chain,
                "matched_words": F.col("matched_words") - double_counted,
            }
        )
        .withColumn("chain", F.count_if("opens").over(window))
        .groupBy(*partition_cols, "chain")
        .agg(
            F.min("doc_start").alias("doc_start"),
            F.min("item_start").alias("item_start"),
            (F.max(F.col("doc_start") + F.col("n_words")) - F.min("doc_start")).alias(
                "n_words"
            ),
            F.sum("matched_words").alias("matched_words"),
        )
    )


def _find_best_segment(scores: Column) -> Column:
    """Return the `start`, `length` and `score` of the first maximum-sum subarray (Kadane's algorithm)."""

    def make_segment(start: Column, length: Column, score: Column) -> Column:
        return F.struct(
            start.alias("start"), length.alias("length"), score.alias("score")
        )

    def update_state(state: Column, score: Column) -> Column:
        prev, best = state["last"], state["best"]
        extended = make_segment(
            prev["start"], prev["length"] + 1, prev["score"] + score
        )
        current = F.when(prev["score"] > 0, extended).otherwise(
            make_segment(prev["start"] + prev["length"], F.lit(1), score)
        )
        best = F.when(current["score"] > best["score"], current).otherwise(best)
        return F.struct(current.alias("last"), best.alias("best"))

    empty = make_segment(F.lit(0), F.lit(0), F.lit(0))
    return F.aggregate(
        scores, F.struct(empty.alias("last"), empty.alias("best")), update_state
    )["best"]


def _extract_seeds(
    docs: DataFrame, masks: Sequence[str], seed_filter: _SeedFilter | None = None
) -> DataFrame:
    """Extract each text's 32-bit word hashes (`words`) and `seeds`, keeping only seeds that pass `seed_filter`, if set.

    Texts without seeds are dropped. A seed's `place` is relative to `origin`, the word offset of the text's first seed.
    """

    def kernel(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts.of(batch["text"]).folded()
        hashes = words.hashes()
        counts = words.counts()
        hits = []
        for mask in masks:
            seeds = hash_windows(
                hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
            ).view(np.int64)
            seeds ^= int(mask, 2)
            starts = (
                np.arange(len(seeds))
                if seed_filter is None
                else seed_filter.passing(seeds)
            )
            starts = starts[words.rows[starts] == words.rows[starts + len(mask) - 1]]
            hits.append(np.stack([starts, seeds[starts]]))
        hits = np.hstack(hits)
        starts, seeds = hits[:, np.argsort(hits[0], kind="stable")]
        row_idx, first_idx, n_seeds = np.unique(
            words.rows[starts], return_index=True, return_counts=True
        )
        seed_structs = to_struct_array(
            seed=seeds,
            place=(starts - np.repeat(starts[first_idx], n_seeds)).astype(np.int32),
        )
        return {
            "row_key": batch["row_key"].take(row_idx),
            "words": to_list_array(hashes.astype(np.int32), counts).take(row_idx),
            "origin": (starts[first_idx] - lengths_to_offsets(counts)[row_idx]).astype(
                np.int32
            ),
            "seeds": to_list_array(seed_structs, n_seeds),
        }

    keyed_docs = docs.select(row_key(), "text")
    key_type = keyed_docs.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, words array<int>, origin int, seeds array<struct<seed: long, place: int>>"
    return map_chunks(keyed_docs, kernel, schema)


@dataclass(frozen=True)
class _SeedFilter:
    bits: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedFilter:
        n_bits = min(
            1 << (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
            MAX_FILTER_BITS,
        )
        probes = F.array(
            *[
                F.shiftright("seed", shift).bitwiseAND(n_bits - 1)
                for shift in PROBE_SHIFTS
            ]
        )
        nonzero_words = (
            seeds.select(F.explode(probes).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bitset.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the Bloom filter might contain."""
        indices = np.flatnonzero(self._is_set(seeds >> PROBE_SHIFTS[0]))
        for shift in PROBE_SHIFTS[1:]:
            indices = indices[self._is_set(seeds[indices] >> shift)]
        return indices

    def _is_set(self, probes: np.ndarray) -> np.ndarray:
        probed_bytes = self.bits[(probes >> 3) & (len(self.bits) - 1)]
        return (probed_bytes >> (probes.astype(np.uint8) & 7) & 1).view(bool)
