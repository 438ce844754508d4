"""Encode texts as token ids using the `tokenizers` library."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from debtlens.llm.arrays import lengths_to_offsets, distinct, find_sorted, ranges
from debtlens.llm.words import TokenizedTexts

MAX_REMEMBERED_IDS = 2**23

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = (
    " It's  a\ttest,\r\n\n of 12 spaces: naïve\x0b\u0301 ΟΔΟΣ\x0c漢字 (the end). "
)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer's JSON. Tasks on a worker share it and its word cache."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as tokenizing whole texts, without adding special tokens.

    If the tokenizer drops whitespace and never uses context across it, a text's ids are the
    concatenated ids of its words. Each distinct word is then tokenized once and cached by its
    64-bit hash, up to `MAX_REMEMBERED_IDS`. This is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._divider, _ = self._tokenize([_SEPARATOR])
        full_text_ids = self._tokenize([_PROBE_TEXT])[0]
        per_word_ids = self._tokenize(_PROBE_TEXT.split())[0]
        self.goes_by_word = len(self._divider) == 1 and np.array_equal(
            full_text_ids, per_word_ids
        )
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self.goes_by_word:
            return self._tokenize(column.fill_null("").to_pylist())
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        words = TokenizedTexts(column)
        unique_idx, inverse_idx = distinct(words.hashes)
        order = np.argsort(words.hashes[unique_idx])
        hashes = words.hashes[unique_idx[order]]
        is_cache_miss = find_sorted(self._hashes, hashes) < 0
        self._remember(
            hashes[is_cache_miss],
            words.strings(unique_idx[order[is_cache_miss]]).to_pylist(),
        )

        spans = np.empty((len(order), 2), np.int32)
        spans[order] = self._spans[np.searchsorted(self._hashes, hashes), None].view(
            np.int32
        )
        starts, lengths = spans.take(inverse_idx, axis=0).T
        return self._ids[ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.bounds]
        )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # Sorted.
        self._spans = np.empty(
            0, np.int64
        )  # Packed 32-bit (start, length) pairs into `_ids`.
        self._ids = np.empty(0, np.uint32)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, lengths = self._tokenize_words(words)
        spans = np.column_stack(
            [len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths]
        )
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._spans = np.insert(
            self._spans, insert_idx, spans.astype(np.int32).view(np.int64).ravel()
        )
        self._ids = np.concatenate([self._ids, ids])

    def _tokenize_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches, using a separator token to recover word boundaries."""
        results = [self._tokenize([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, _ = self._tokenize([f" {_SEPARATOR} ".join([*batch, ""])])
            ends = np.flatnonzero(ids == self._divider)
            if len(ends) == len(batch):
                results.append((np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
            else:
                results.append(self._tokenize(batch))
        ids, lengths = zip(*results)
        return np.concatenate(ids), np.concatenate(lengths)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(map(len, ids), np.int64)
