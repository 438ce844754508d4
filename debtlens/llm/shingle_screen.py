"""Filter out texts whose known shingles are too few or too far apart to form a match."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.arrays import parent_indices
from debtlens.llm.batches import Columns, map_slices

MAX_SLOTS = (
    2**22
)  # 32 MB. A fuller filter gives more false positives, but no false negatives.

_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleScreen:
    """A Bloom filter stored in 64-bit `slots`. `spans` maps each hit count to its maximum span."""

    slots: np.ndarray
    spans: dict[int, int]

    @classmethod
    def of(cls, known_shingles: DataFrame) -> "ShingleScreen":
        """Build the filter from a materialised DataFrame of known shingles.

        Each row has a `shingle` and the number of `hits` its source requires within a `span`.
        """
        slots = np.zeros(min(known_shingles.count() + 1, MAX_SLOTS), np.int64)
        size = len(slots)

        def assign_slots(batch: pa.RecordBatch) -> Columns:
            return dict(
                zip(
                    ("slot", "bits"),
                    _compute_slots_and_masks(batch["shingle"].to_numpy(), size),
                )
            )

        slot_masks = map_slices(
            known_shingles.select("shingle"), assign_slots, "slot BIGINT, bits BIGINT"
        )
        merged_masks = (
            slot_masks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        slots[merged_masks["slot"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(slots, dict(known_shingles.groupBy("hits").max("span").collect()))

    def passes(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that may contain a match.

        `shingles` holds the concatenated shingles of all texts, and `counts` the number per text.
        """
        slot_idx, masks = _compute_slots_and_masks(shingles, len(self.slots))
        hit_idx = np.flatnonzero(self.slots[slot_idx] & masks == masks)
        text_idx = parent_indices(counts)[hit_idx]
        is_candidate = np.zeros(len(counts), bool)
        for min_hits, span in self.spans.items():
            first = np.arange(len(hit_idx) - min_hits + 1)
            last = first + min_hits - 1
            in_span = (hit_idx[last] - hit_idx[first] < span) & (
                text_idx[last] == text_idx[first]
            )
            is_candidate[text_idx[first[in_span]]] = True
        return is_candidate


def _compute_slots_and_masks(
    shingles: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot index and bitmask for each shingle."""
    hashes = shingles.view(np.int64)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * n & 63) for n in range(_BITS_PER_SHINGLE)]
    )
    return (hashes >> 6 * _BITS_PER_SHINGLE) % size, masks
