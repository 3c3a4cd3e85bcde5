"""Group exact and near duplicates into families so that a heavily duplicated text cannot dominate model training.

The family key is the MinHash of a text's word shingles (Broder, "On the resemblance and containment of documents",
1997). Exact duplicates always share a key; other pairs do so with probability close to their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from orderlake.llm.batches import apply_text_kernel
from orderlake.llm.words import TokenizedTexts, hash_windows

WINDOW_WORDS = 5


def compute_family_key(text: Column | str) -> Column:
    """Compute the family key of the full text, ignoring case and punctuation. Null and wordless texts share a key."""
    return apply_text_kernel(
        lambda texts: pa.array(families(TokenizedTexts.of(texts).folded())),
        text,
        "long",
    )


def families(words: TokenizedTexts) -> np.ndarray:
    """Return each text's minimum shingle hash. A shingle starts at every word and is truncated at the end of the text."""
    positions = np.arange(len(words.rows)) + WINDOW_WORDS * words.rows
    padded = np.zeros(len(words.rows) + WINDOW_WORDS * words.n_texts, np.uint64)
    padded[positions] = words.hashes()
    min_hashes = np.full(words.n_texts, np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        words.rows,
        hash_windows(padded, range(WINDOW_WORDS)).view(np.int64)[positions],
    )
    return min_hashes
