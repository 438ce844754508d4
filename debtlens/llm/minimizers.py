"""Minimizers (Roberts et al., 2004): k-mer sampling that is consistent across identical spans."""

import numpy as np

from debtlens.llm.arrays import lengths_to_offsets, parent_indices, ranges
from debtlens.llm.words import TokenizedTexts


class Minimizers:
    """The k-mer with the smallest hash in each sliding window of `window` k-mers.

    Text `t` has `counts[t]` windows. For each window, `text` is the index of its text, `seed` is
    the minimizer's hash and `word` is the minimizer's start index in `words`.
    """

    def __init__(self, words: TokenizedTexts, kmer_size: int, window: int):
        kmers, kmer_counts = words.shingles(kmer_size)
        kmer_offsets = lengths_to_offsets(kmer_counts)[:-1]
        self.counts = np.maximum(kmer_counts - window + 1, 0)
        min_indices = _window_minima(kmers, window)[ranges(kmer_offsets, self.counts)]
        self.text = parent_indices(self.counts)
        self.seed = kmers[min_indices].view(np.int64)
        self._position = min_indices - kmer_offsets[self.text]
        self._window = window
        self.word = words.bounds[self.text] + self._position

    def picks(self) -> np.ndarray:
        """Return one window index for each selected k-mer.

        In a run of one repeated word every k-mer ties for the minimum, so keeping one per window
        length is enough.
        """
        is_new = np.diff(self.text, prepend=-1) != 0
        is_new[1:] |= (np.diff(self.seed) != 0) | (
            np.diff(self._position // self._window) != 0
        )
        return np.flatnonzero(is_new)


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)
