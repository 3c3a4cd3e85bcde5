"""Dictionary-encode the words in a chunk of texts as flat arrays, so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlake.llm.batches import concat_ranges

# 2^64 divided by the golden ratio, the usual multiplier for mixing hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in reading order. Word `i` is `vocabulary[codes[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build an instance from one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        non_empty = pc.binary_length(words).to_numpy() > 0
        rows = np.repeat(
            np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            rows[non_empty],
            len(word_lists),
        )

    def folded(self, separator_pattern: str = r"[^\pL\pM\pN]+") -> TokenizedTexts:
        """Lowercase the words and split them on `separator_pattern` (non-alphanumeric characters by default)."""
        parts = TokenizedTexts.of(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), separator_pattern, " "
            )
        )
        n_parts = parts.counts()
        lengths = n_parts[self.codes]
        codes = parts.codes[
            concat_ranges((np.cumsum(n_parts) - n_parts)[self.codes], lengths)
        ]
        return TokenizedTexts(
            parts.vocabulary, codes, np.repeat(self.rows, lengths), self.n_texts
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of `window_size` words that does not cross a text boundary."""
        end_rows = self.rows[window_size - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at `offsets` from each start position into one hash. Offsets must be ascending."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)
    return window_hashes


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each string in `vocabulary`, or -1 if it is not found."""
    return pc.index_in(strings, vocabulary).fill_null(-1).to_numpy()
