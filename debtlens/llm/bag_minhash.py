"""Texts as multisets of shingles, and their BagMinHash signatures (Ertl, 2018)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from debtlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct,
    mix64,
    parent_indices,
    ranges,
)
from debtlens.llm.words import TokenizedTexts


class Bags(NamedTuple):
    """Flattened multisets: bag `owner[i]` contains `element[i]` with multiplicity `weight[i]`."""

    element: np.ndarray
    weight: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray  # The total weight of each bag, at least 1.

    @classmethod
    def of_texts(cls, column: pa.Array, shingle_words: int) -> "Bags":
        """Build bags of lowercase word shingles. A text shorter than one shingle counts as one."""
        shingles, sizes = TokenizedTexts(column, lower=True).shingles(
            shingle_words, at_least=1
        )
        bag_ids = parent_indices(sizes)
        unique_idx, codes = distinct(shingles + bag_ids.view(np.uint64))
        return cls(shingles[unique_idx], np.bincount(codes), bag_ids[unique_idx], sizes)

    def units(self) -> np.ndarray:
        """Hash each occurrence of each element, so that the bags can be compared as sets."""
        return mix64(
            np.repeat(self.element, self.weight)
            + ranges(1, self.weight).view(np.uint64)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        return np.add.reduceat(self.units(), lengths_to_offsets(self.sizes)[:-1])

    def similarity(self, other: "Bags") -> np.ndarray:
        """Return each bag's exact weighted Jaccard similarity to the same-index bag in `other`."""
        keys = (bags.element + bags.owner.view(np.uint64) for bags in (self, other))
        _, self_idx, other_idx = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        min_weights = np.minimum(self.weight[self_idx], other.weight[other_idx])
        intersection = np.bincount(self.owner[self_idx], min_weights, len(self.sizes))
        return intersection / (self.sizes + other.sizes - intersection)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return a signature row per bag. Slot collision probability is weighted Jaccard similarity.

    Each unit of an element's weight has a Poisson process whose points are assigned to random
    slots, and each slot stores its minimum arrival time. To avoid iterating over units, weights
    are grouped into tiers (0, 1], (1, 2], (2, 4], ..., each with one process at the combined rate
    of its units. Random bits bisect the tier to assign each point to a unit, and the point is
    accepted if the bag contains that unit. A process stops once it passes its bag's largest slot
    value.
    """
    tier_counts = np.frexp(bags.weight - 1)[1] + 1
    element_idx = parent_indices(tier_counts)
    tier = ranges(0, tier_counts)
    tier_start = (1 << tier) >> 1
    width = np.maximum(tier_start, 1)
    residual = bags.weight[element_idx] - tier_start
    seed = mix64(bags.element[element_idx] + tier.view(np.uint64))
    bag_ids = bags.owner[element_idx]
    last_times = np.zeros(len(seed))

    min_times = np.full((len(bags.sizes), num_slots), np.inf)
    num_draws = 0
    while len(seed):
        # All processes use the same batch schedule, so a point's time is bitwise reproducible.
        counters = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        num_draws += len(counters)
        bits = mix64(seed + GOLDEN_GAMMA * counters[:, None])
        interarrival_times = -np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53)
        times = last_times + np.cumsum(interarrival_times, axis=0) / width
        bits = mix64(bits)
        slot = ((bits >> 32).view(np.int64) * num_slots) >> 32
        accepted = np.where(bits.view(np.int64) & (width - 1) < residual, times, np.inf)
        np.minimum.at(
            min_times.reshape(-1),
            (bag_ids * num_slots + slot).ravel(),
            accepted.ravel(),
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        seed = seed[active]
        bag_ids = bag_ids[active]
        width = width[active]
        residual = residual[active]
        last_times = times[-1, active]
    return min_times.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band."""
    return mix64(signatures).reshape(len(signatures), num_bands, -1).sum(axis=2)
