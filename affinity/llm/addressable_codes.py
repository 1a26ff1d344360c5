"""Directly addressable codes: a variable-length integer encoding with random access.

A value is split into chunks, least significant bits first. Level ``n`` stores the ``n``-th chunk of every value that
has one, a continuation bitmap, and a directory for constant-time rank queries on that bitmap. A value's rank is its
index in the next level (Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to
variable-length codes", 2013).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Chunk width in bits for each level. Each width divides 8, and they sum to 32.
WIDTHS = (8, 4, 4, 8, 8)
# Number of 64-bit bitmap words per rank directory entry (one cache line).
_BLOCK_WORDS = 8


class Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, width: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        """Pack one chunk and one continuation bit per value. The last level has no continuations, so no bitmap."""
        chunks_per_byte = 8 // width
        packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
        for slot in range(chunks_per_byte):
            slot_chunks = chunks[slot::chunks_per_byte]
            packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
        bitmap = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        words = np.pad(bitmap, (0, -len(bitmap) % (8 * _BLOCK_WORDS))).view("<u8")
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(
            width,
            len(chunks),
            packed,
            words,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        byte_index, shift = np.divmod(indices * self.width, 8)
        return (self.chunks[byte_index] >> shift & (1 << self.width) - 1).astype(
            np.uint32
        )

    def goes_on_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.goes_on[indices // 64] >> (indices % 64).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, bit_offset = np.divmod(indices, 64 * _BLOCK_WORDS)
        prefix_bits = (
            (bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        words = self.goes_on.reshape(-1, _BLOCK_WORDS)[block] & ~(
            ~np.uint64(0) << prefix_bits
        )
        return self.ranks[block] + np.bitwise_count(words).sum(axis=1, dtype=np.int64)

    def all_chunks(self) -> np.ndarray:
        slots = [
            self.chunks >> shift & (1 << self.width) - 1
            for shift in range(0, 8, self.width)
        ]
        return np.stack(slots, axis=1).ravel()[: self.size].astype(np.uint32)


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers into levels. Smaller values take less space."""
    levels = []
    for width in WIDTHS:
        if len(values):
            high_bits = values >> width
            has_next = high_bits != 0
            levels.append(
                Level.of(width, values.astype(np.uint8) & (1 << width) - 1, has_next)
            )
            values = high_bits.compress(has_next)
    return levels


def values_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at the given indices, using a few memory reads per value."""
    values = np.zeros(len(indices), np.uint32)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= level.chunks_at(indices) << shift
        if len(level.goes_on):
            has_next = level.goes_on_at(indices)
            indices = level.rank(indices[has_next])
            pending = pending[has_next]
            shift = shift + level.width
    return values


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values. Faster than ``values_at`` because sequential access needs no rank queries."""
    values = np.empty(0, np.uint32)
    for level in reversed(levels):
        high_bits, values = values, level.all_chunks()
        has_next = np.unpackbits(level.goes_on.view(np.uint8), bitorder="little").view(
            bool
        )
        values[np.flatnonzero(has_next)] |= high_bits << level.width
    return values
