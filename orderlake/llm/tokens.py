"""Documents as token ids, cut into pieces that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlake.llm.batches import to_list_array, map_chunks, concat_ranges
from orderlake.llm.words import TokenizedTexts, lookup_indices

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 500
# A word of one token that hardly occurs in text, which marks where the ids of each word end.
SENTINEL = "~"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    word_by_word: bool = False,
) -> DataFrame:
    """`doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit) of every piece, without a shuffle.

    A document is the ids of its whole text followed by `end_id`, so a null or empty text is one token. Only one
    of more than `max_tokens` is cut, into full pieces and a rest. Repeated rows and null ids each give their own
    pieces, other columns are ignored, and no rows give no rows.

    The vocabulary file is read where the job is submitted. For a tokenizer that drops white space and never
    joins across it, `word_by_word` gives the same ids several times faster by encoding each spelling once.
    """
    encoder = _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    ending = np.array([end_id], ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def cut(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("")
        encoded = (
            encoder.encode_by_word(texts)
            if word_by_word
            else encoder.encode(texts.to_pylist())
        )
        documents = [ids + ending for ids in encoded]
        lengths = np.array([len(ids) // width for ids in documents], np.int64)
        n_pieces = -(-lengths // max_tokens)
        rows = np.repeat(np.arange(len(documents)), n_pieces)
        piece = concat_ranges(0, n_pieces)
        starts = piece * max_tokens
        ids = [
            documents[row][start * width : (start + max_tokens) * width]
            for row, start in zip(rows, starts)
        ]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece.astype(np.int32),
            "start": starts,
            "length": np.minimum(lengths[rows] - starts, max_tokens),
            "ids": pa.array(ids, pa.binary()),
        }

    texts = docs.select(docs["doc_id"].cast("long"), "text")
    return map_chunks(
        texts, cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """A tokenizer that is loaded on first use in each task, and remembers the ids of the words it has seen."""

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None
        self.is_ending = None
        self.spellings = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._ids_of(text).tobytes() for text in texts]

    def encode_by_word(self, texts: pa.Array) -> list[bytes]:
        if len(self.spellings) > MAX_REMEMBERED_WORDS:
            self.spellings, self.ids = self.spellings[:0], self.ids[:0]
        words = TokenizedTexts.of(texts)
        codes = lookup_indices(self.spellings, words.vocabulary)
        entries = np.full(len(words.vocabulary), -1)
        entries[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new = np.flatnonzero(entries < 0)
        new = new[
            pc.sort_indices(pc.utf8_is_alpha(words.vocabulary.take(new))).to_numpy()
        ]
        unseen, entries[new] = words.vocabulary.take(new), len(
            self.spellings
        ) + np.arange(len(new))
        groups = (
            unseen[start : start + WORDS_PER_CALL]
            for start in range(0, len(unseen), WORDS_PER_CALL)
        )
        self.spellings = pa.concat_arrays([self.spellings, unseen])
        self.ids = pa.concat_arrays([self.ids, *map(self._encode_words, groups)])
        return pc.binary_join(
            to_list_array(self.ids.take(entries).take(words.codes), words.counts()), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """All words in one call if it is certain where the ids of each end, and otherwise one by one.

        Words of letters alone end in a token that the vocabulary marks as an ending. Others get a fence.
        """
        spellings = words.to_numpy(zero_copy_only=False).tolist()
        fence = self._ids_of(SENTINEL)
        if self.is_ending.any() and pc.all(pc.utf8_is_alpha(words)).as_py():
            ids = self._ids_of(" ".join(spellings))
            ends = np.flatnonzero(self.is_ending[ids]) + 1
        else:
            ids = self._ids_of(f" {SENTINEL} ".join([*spellings, ""]))
            fences = np.flatnonzero(np.isin(ids, fence))
            ids = np.delete(ids, fences)
            ends = fences - np.arange(len(fences))
        if len(ends) != len(words):
            return pa.array(self.encode(spellings), pa.binary())
        offsets = (np.append(0, ends) * ID_TYPE.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _ids_of(self, text: str) -> np.ndarray:
        if self.tokenizer is None:
            # A task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            vocabulary = self.tokenizer.get_vocab()
            suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
            self.is_ending = np.zeros(max(vocabulary.values()) + 1, bool)
            self.is_ending[
                [
                    number
                    for token, number in vocabulary.items()
                    if suffix and token.endswith(suffix)
                ]
            ] = True
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
