"""Language identification by cross-parsing (Ziv and Merhav, "A measure of relative entropy between individual
sequences", 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, which a suffix automaton
finds in one step per byte. The phrase count, weighted by the bits needed to encode a phrase against that reference,
estimates the cross entropy. The language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_text_kernel,
    to_struct_array,
)
from orderlake.llm.corpus import deterministic_uniform
from orderlake.llm.words import TokenizedTexts

UNDETERMINED = "und"
# Parsing is vectorized over segments of this many bytes, so a long text takes no more steps than a short one.
SEGMENT_LENGTH = 256
# Bits to encode a phrase's length, in addition to its offset. This prevents a bias toward very small references.
LENGTH_BITS = 8
# Softmax temperature: a lead of SOFT_BITS plus SOFT_SHARE of the lowest bit cost makes a language e times as likely.
SOFT_BITS, SOFT_SHARE = 16, 0.03
PASSAGE_CHARS = 160
MAX_REFERENCE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton of a reference text, stored as a flat transition table. A mismatch starts the next phrase.

    The next state is `table[state + columns[byte]]`. States >= `restart` indicate that the byte started a new
    phrase. `restart` itself is the initial state and has no phrase to extend. Byte 0 is padding.
    """

    lang: str
    reference_bytes: int
    columns: np.ndarray
    table: np.ndarray
    restart: int

    @classmethod
    def of(cls, lang: str, reference: bytes) -> SuffixAutomaton:
        alphabet = sorted(set(reference))
        width = len(alphabet) + 2
        columns = np.zeros(256, np.int32)
        columns[alphabet], columns[0] = np.arange(1, width - 1), width - 1
        transitions = _build_suffix_automaton(columns[list(reference)].tolist())
        failure_row = np.append(len(transitions) + np.arange(width - 1), 0).astype(
            np.int32
        )
        table = np.tile(failure_row, (len(transitions), 1))
        for state, targets in enumerate(transitions):
            for column, target in targets.items():
                table[state, column] = target
        table = np.vstack([table, failure_row, table[table[0, 1:-1]]])
        return cls(
            lang,
            len(reference),
            columns,
            table.ravel() * width,
            len(transitions) * width,
        )

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment, given one column of bytes per segment."""
        states = np.full(segments.shape[1], self.restart, np.int32)
        counts = np.zeros(segments.shape[1], np.int32)
        for symbols in segments:
            states = self.table.take(states + self.columns.take(symbols))
            counts += states >= self.restart
        return counts


def identify_language(
    docs: DataFrame, automata: Sequence[SuffixAutomaton]
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `bits_per_byte` for every row, without a shuffle.

    The prediction uses only the lowercased letters of the full text. The result is `und` with score 0 if the text
    is null or has no letters, or if `automata` is empty. Ties resolve to the first language. Duplicate rows and null
    ids get no special handling, other columns are ignored, and empty input produces empty output.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    prediction = apply_text_kernel(
        lambda texts: _identify_batch(texts, automata), "text", schema
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def fit_languages(
    docs: DataFrame, reference_bytes: int = 40_000
) -> list[SuffixAutomaton]:
    """Build one automaton per non-null `lang` that has text containing a letter, sorted by language.

    Each is built from at most `reference_bytes` of short passages sampled from many documents. A transition table
    takes about 250 bytes per reference byte, so the total reference size must not exceed `MAX_REFERENCE_BYTES`.
    """
    labelled = docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_REFERENCE_BYTES // reference_bytes
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a lower reference_bytes"
        )
    if not doc_counts:
        return []
    sample = _sample_passages(
        labelled, dict(doc_counts), math.ceil(1.5 * reference_bytes / PASSAGE_CHARS)
    ).collect()
    references = _normalize_texts(pa.array([row.text for row in sample], pa.string()))
    return [
        SuffixAutomaton.of(row.lang, text[:reference_bytes])
        for row, text in zip(sample, references)
        if text
    ]


def count_phrases(
    texts: Sequence[bytes], automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Return phrase counts per automaton (rows) and text (columns). Phrases never cross a segment boundary."""
    n_segments = np.array(
        [max(math.ceil(len(text) / SEGMENT_LENGTH), 1) for text in texts], np.int64
    )
    padded = b"".join(
        text.ljust(count * SEGMENT_LENGTH, b"\0")
        for text, count in zip(texts, n_segments)
    )
    segments = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_LENGTH).T
    )
    starts = lengths_to_offsets(n_segments)[:-1]
    return np.array(
        [np.add.reduceat(automaton.phrases(segments), starts) for automaton in automata]
    )


def _sample_passages(
    labelled: DataFrame, doc_counts: dict[str, int], n_passages: int
) -> DataFrame:
    """Concatenate up to `n_passages` passages per language, taken round-robin from about as many sampled documents."""
    fractions = F.create_map(
        *[
            F.lit(item)
            for lang, count in doc_counts.items()
            for item in (lang, n_passages / count)
        ]
    )
    sampled = labelled.where(deterministic_uniform() < fractions[F.col("lang")])
    pattern = rf"(?s).{{1,{PASSAGE_CHARS}}}(?:\s|\z)|.{{{PASSAGE_CHARS}}}"
    passage_hash = F.xxhash64("passage")
    return (
        sampled.select(
            "doc_id",
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("passage"),
        )
        .where(F.col("passage").rlike(r"\p{L}"))
        .groupBy("passage", "lang")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy("doc_id", "lang").orderBy(passage_hash)
            ),
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("lang").orderBy("turn", passage_hash)
            ),
        )
        .where(F.col("place") <= n_passages)
        .groupBy("lang")
        .agg(
            F.array_join(
                F.array_sort(F.collect_list(F.struct("place", "passage")))["passage"],
                " ",
            ).alias("text")
        )
        .orderBy("lang")
    )


def _identify_batch(
    texts: pa.Array, automata: Sequence[SuffixAutomaton]
) -> pa.StructArray:
    scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(automata)
    lang_idx = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    entropy = np.zeros(len(texts))
    if scorable.any():
        normalized = _normalize_texts(texts.filter(scorable))
        phrase_bits = (
            np.log2([automaton.reference_bytes for automaton in automata]) + LENGTH_BITS
        )
        bits = count_phrases(normalized, automata) * phrase_bits[:, None]
        lang_idx[scorable], min_bits = bits.argmin(axis=0), bits.min(axis=0)
        score[scorable] = 1 / np.exp(
            (min_bits - bits) / (SOFT_BITS + SOFT_SHARE * min_bits)
        ).sum(axis=0)
        entropy[scorable] = min_bits / [max(len(text), 1) for text in normalized]
    langs = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
    return to_struct_array(
        lang_pred=langs.take(lang_idx),
        score=score,
        bits_per_byte=pa.array(entropy, mask=~scorable),
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Reduce each text to its lowercased letter runs, separated and surrounded by single spaces."""
    words = TokenizedTexts.of(texts).folded(r"[^\pL\pM]+")
    joined = pc.binary_join(
        to_list_array(words.vocabulary.take(words.codes), words.counts()), " "
    )
    return [
        text and b" " + text + b" " for text in joined.cast(pa.binary()).to_pylist()
    ]


def _build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 spell exactly the substrings (Blumer et al., 1985)."""
    transitions = [{}]
    link = [-1]
    depth = [0]
    last = 0

    def add_state(targets: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(targets)
        link.append(suffix_link)
        depth.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, depth[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            link[last] = link[target] = clone = add_state(
                dict(transitions[target]), link[target], depth[state] + 1
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = link[state]
    return transitions
