"""Elias-Fano coding of a non-decreasing sequence (Elias, 1974; Vigna, "Quasi-succinct indices", 2013)."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

HEADER_FORMAT = "<IIB"  # Value count, number of upper-bit blocks, lower bits per value.
BLOCK_BYTES = 32

# SET_BIT_POSITIONS[b, r] is the position of the r-th set bit of byte b.
SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """A random-access sequence of ``count`` values up to u, stored in at most ``log2(u / count) + 2.4`` bits each.

    A value's lower ``width`` bits are stored uncompressed. Its upper bits are stored in unary: the i-th value sets bit
    ``i + (value >> width)``. Decoding selects the i-th set bit using ``ones_before``, a rank index that counts
    the set bits before each block.
    """

    count: int
    width: int
    ones_before: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values in ascending order.")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lower_bits = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(
            bool
        )
        upper_bits = np.zeros(
            ((count + (max_value >> width)) // (8 * BLOCK_BYTES) + 1, 8 * BLOCK_BYTES),
            bool,
        )
        upper_bits.flat[(values >> width).astype(np.int64) + np.arange(count)] = True
        popcounts = upper_bits.sum(axis=1)
        upper = np.packbits(upper_bits, axis=1, bitorder="little")
        lower = np.packbits(lower_bits, bitorder="little")
        return cls(
            count, width, (popcounts.cumsum() - popcounts).astype("<u4"), upper, lower
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"The sequence has {self.count} values.")
        bit_offsets = indices[:, None] * self.width + np.arange(self.width)
        lower_bits = (self.lower[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
            np.uint64
        )
        lower = (lower_bits << np.arange(self.width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._select(indices) - indices).astype(np.uint64) << self.width | lower

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank: binary search for the block, then find the byte and bit."""
        block = np.searchsorted(self.ones_before, ranks, side="right") - 1
        rank_in_block = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(self.upper[block]).astype(np.int64)
        is_before_target = popcounts.cumsum(axis=1) <= rank_in_block[:, None]
        byte = is_before_target.sum(axis=1)
        rank_in_byte = rank_in_block - (popcounts * is_before_target).sum(axis=1)
        return (block * BLOCK_BYTES + byte) * 8 + SET_BIT_POSITIONS[
            self.upper[block, byte], rank_in_byte
        ]

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER_FORMAT, self.count, len(self.upper), self.width)
        return (
            header
            + self.ones_before.tobytes()
            + self.upper.tobytes()
            + self.lower.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, num_blocks, width = struct.unpack_from(HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        ones_before, upper, lower = np.split(
            body, [4 * num_blocks, (4 + BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            width,
            ones_before.view("<u4"),
            upper.reshape(num_blocks, BLOCK_BYTES),
            lower,
        )
