"""Elias-Fano encoding: store n sorted integers up to u in about 2 + log2(u / n) bits each."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_INTERVAL = 256
_HEADER = struct.Struct(
    "<QQB"
)  # Value count, number of 64-bit words in `highs`, and `low_bits`.


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of sorted integers with random access.

    Value `i` stores its `low_bits` in `lows` and sets bit `i + (value >> low_bits)` of `highs`.
    `samples` holds the position of every 256th set bit, so `select` can start near its target.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to 2**30 non-decreasing unsigned 64-bit values."""
        values, count = values.astype(np.uint64), len(values)
        if count > 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("The values must be in ascending order, and at most 2**30")
        mean_gap = int(values[-1]) // count if count else 0
        low_bits = max(mean_gap.bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        lows = np.packbits(bits[:, :low_bits], bitorder="little")
        bit_positions = (values >> low_bits).view(np.int64) + np.arange(count)
        bitmap = np.zeros((bit_positions.max(initial=0) // 64 + 1) * 64, bool)
        bitmap[bit_positions] = True
        highs = np.packbits(bitmap, bitorder="little").view("<u8")
        return cls(
            count,
            low_bits,
            lows,
            highs,
            bit_positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at `indexes` without decoding any others."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"There are {self.count} values")
        values = (self._set_bits(indexes) - indexes).view(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_positions = indexes * self.low_bits + bit
            values |= (self.lows[bit_positions >> 3] >> (bit_positions & 7) & 1).view(
                np.uint64
            ) << bit
        return values

    def _set_bits(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank.

        Scan word by word from the preceding sample, then locate the bit within its word.
        """
        sample_positions = self.samples[ranks // _SAMPLE_INTERVAL].astype(np.int64)
        word_idx = sample_positions >> 6
        shift = (sample_positions & 63).view(np.uint64)
        bits = self.highs[word_idx] >> shift << shift
        remaining = ranks % _SAMPLE_INTERVAL
        active = np.arange(len(ranks))
        while len(
            active := active[remaining[active] >= np.bitwise_count(bits[active])]
        ):
            remaining[active] -= np.bitwise_count(bits[active])
            word_idx[active] += 1
            bits[active] = self.highs[word_idx[active]]
        unpacked = np.unpackbits(
            bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        prefix_counts = np.cumsum(unpacked, axis=1, dtype=np.uint8)
        return 64 * word_idx + (prefix_counts <= remaining[:, None]).sum(axis=1)

    def write(self, file: BinaryIO) -> None:
        """Append the header, `lows`, `highs` and `samples` to a file, all little-endian."""
        file.write(_HEADER.pack(self.count, len(self.highs), self.low_bits))
        for array in (self.lows, self.highs, self.samples):
            file.write(array.tobytes())

    @classmethod
    def read(cls, file: BinaryIO) -> "EliasFano":
        """Deserialise a sequence written by `write`."""
        count, num_words, low_bits = _HEADER.unpack(file.read(_HEADER.size))
        lows = np.frombuffer(file.read(-(-count * low_bits // 8)), np.uint8)
        highs = np.frombuffer(file.read(8 * num_words), "<u8")
        samples = np.frombuffer(file.read(4 * -(-count // _SAMPLE_INTERVAL)), "<u4")
        return cls(count, low_bits, lows, highs, samples)
