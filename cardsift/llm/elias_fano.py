"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Encoding ``n`` values up to ``u`` takes about ``2 + log2(u / n)`` bits per value. The low bits are
bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i``, so ``high`` is
recovered with a *select* query, which finds the position of the ``i``-th set bit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sampling interval for set-bit positions, so select only scans between two adjacent samples.
SAMPLE_EVERY = 64


class EliasFano(NamedTuple):
    low_width: int
    low_bits: bytes
    high_bits: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must be non-empty, non-negative and non-decreasing."""
        values = np.asarray(values, np.int64)
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        positions = (values >> width) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, np.uint8)
        high[positions] = 1
        low_bits, high_bits = (
            np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
            for bits in (low, high)
        )
        return cls(
            width,
            low_bits,
            high_bits,
            positions[::SAMPLE_EVERY].astype("<u4").tobytes(),
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the whole sequence."""
        indexes = np.asarray(indexes, np.int64)
        shifts = np.arange(self.low_width)
        offsets = indexes[:, None] * self.low_width + shifts
        bits = (
            np.frombuffer(self.low_bits, np.uint8)[offsets >> 3] >> (offsets & 7)
        ) & 1
        return ((self._select(indexes) - indexes) << self.low_width) | (
            bits << shifts
        ).sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        high = np.frombuffer(self.high_bits, np.uint8)
        samples = [*np.frombuffer(self.samples, "<u4").tolist(), 8 * len(high)]
        blocks, local_ranks = np.divmod(ranks, SAMPLE_EVERY)
        positions = np.empty(len(ranks), np.int64)
        for block in np.unique(blocks):
            start, stop = samples[block : block + 2]
            bits = np.unpackbits(high[start >> 3 : (stop >> 3) + 1], bitorder="little")
            in_block = blocks == block
            positions[in_block] = (
                start + np.flatnonzero(bits[start & 7 :])[local_ranks[in_block]]
            )
        return positions
