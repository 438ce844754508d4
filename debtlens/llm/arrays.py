"""NumPy helpers for hashing and for flattened ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset, plus the final end offset: [2, 3] gives [0, 2, 5]."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element: [2, 3] gives [0, 0, 1, 1, 1]."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts [7, 0] and lengths [2, 3] give [7, 8, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize in order of appearance. Return an index per unique value and a code per element."""
    codes, uniques = pd.factorize(values)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return indices, codes


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or -1 if not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices whose total cost is at most `budget`. An oversized item gets its own slice."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
