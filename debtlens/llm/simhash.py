"""SimHash fingerprints of word windows, and an index for exact Hamming radius search."""

from collections.abc import Iterator

import numpy as np

from debtlens.llm.arrays import lengths_to_offsets, chunk_by_cost, ranges

MAX_WINDOW_WORDS = 255

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_CANDIDATE_BATCH_SIZE = 2**17


class WindowHasher:
    """Computes the 64-bit SimHash of any window over a sequence of word hashes in constant time.

    Stores a prefix sum per bit position as one-byte counters, packed eight per integer. The
    counters overflow, but the difference of two sums is exact for up to `MAX_WINDOW_WORDS` words.
    """

    def __init__(self, word_hashes: np.ndarray):
        padded = np.concatenate([np.zeros(1, np.uint64), word_hashes])
        self._counts = (
            np.unpackbits(padded.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        np.cumsum(self._counts, axis=0, out=self._counts)

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of the `width` words at each start position."""
        bit_counts = self._counts.take(starts + width, axis=0)
        bit_counts -= self._counts.take(starts, axis=0)
        return np.packbits(bit_counts.view(np.uint8) > width // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints within `radius` bits differ by at most `radius // 4` bits in at least one block.
    Each is indexed under every block value within that distance, so four lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (entries, lengths_to_offsets(bucket_sizes), bucket_sizes)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, entry) indices within the radius. Pairs may be duplicated."""
        for block, (entries, offsets, bucket_sizes) in zip(
            _split_into_blocks(queries), self._tables
        ):
            n_candidates = bucket_sizes[block]
            for chunk in chunk_by_cost(n_candidates, _CANDIDATE_BATCH_SIZE):
                entry_idx = entries.take(
                    ranges(offsets[block[chunk]], n_candidates[chunk])
                )
                diff_bits = np.repeat(
                    queries[chunk], n_candidates[chunk]
                ) ^ self._fingerprints.take(entry_idx)
                match_idx = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                query_idx = np.searchsorted(
                    np.cumsum(n_candidates[chunk]), match_idx, "right"
                )
                yield chunk.start + query_idx, entry_idx[match_idx]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
