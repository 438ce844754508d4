"""Tokenize a batch of texts into words and word shingles, stored as flat arrays."""

import string
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from debtlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    ranges,
)

_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace and `separators`.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `data[text_starts[t]]` and has
    `counts[t]` words, starting at word index `bounds[t]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: str = ""):
        texts = pc.utf8_lower(texts) if lower else texts
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b" ".join([b"", *encoded_texts, b" " * 8])
        self.text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        in_word = np.frombuffer(
            self.data.translate(_build_token_byte_mask(separators)), bool
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * ranges(1, n_extra_blocks)
        block_lengths = np.minimum(lengths[word_idx] - block_offsets, 8)
        block_hashes = mix64(
            blocks[self.starts[word_idx] + block_offsets]
            & _PREFIX_BYTE_MASKS[block_lengths]
        )
        np.add.at(hashes, word_idx, mix64(block_hashes + block_offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        data = np.frombuffer(self.data, np.uint8)[ranges(self.starts[indices], lengths)]
        offsets = pa.py_buffer(lengths_to_offsets(lengths))
        return pa.LargeStringArray.from_buffers(
            len(indices), offsets, pa.py_buffer(data)
        )

    def shingles(self, size: int, at_least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles within each text, and the count per text.

        With `at_least=1`, a text shorter than `size` words counts as one shingle.
        """
        padded = np.zeros(len(self.starts) + size * (len(self.counts) + 1), np.uint64)
        padded_starts = self.bounds[:-1] + size * np.arange(len(self.counts))
        padded[ranges(padded_starts, self.counts)] = self.hashes
        rolling_hashes = padded[:-size].copy()
        for step in range(1, size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step - size]
        counts = np.maximum(self.counts - size + 1, at_least)
        return mix64(rolling_hashes[ranges(padded_starts, counts)]), counts


@cache
def _build_token_byte_mask(separators: str) -> bytes:
    return bytes(chr(byte) not in string.whitespace + separators for byte in range(256))
