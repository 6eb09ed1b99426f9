"""Elias-Fano encoding of a non-decreasing sequence, with vectorized lookups on the encoded data.

Each value is split into low and high bits. The low bits are bit-packed. The high bits are unary
coded: value ``i`` sets bit ``high + i``. This uses about ``2 + log2(max / count)`` bits per value.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import offsets

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)
_HEADER_WORDS = 3


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing integers as 64-bit words for ``EliasFano`` to read."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    high = np.zeros(count + (max_value >> width) + 2, bool)
    high[(values >> width) + np.arange(count)] = True
    low = np.empty((count, width), bool)
    for bit in range(width):
        low[:, bit] = values >> bit & 1
    high_words = _pack_bits(high)
    header = np.array([count, width, len(high_words)], np.uint64)
    ones_before = offsets(np.bitwise_count(high_words)).view(np.uint64)
    padding = np.zeros(2, np.uint64)
    return np.concatenate(
        [header, high_words, ones_before, _pack_bits(low.ravel()), padding]
    )


class EliasFano:
    """Random access and successor search on an encoded sequence, without fully decoding it."""

    def __init__(self, words: np.ndarray) -> None:
        self._count, self._width, num_high_words = map(int, words[:_HEADER_WORDS])
        self._high, ones_before, self._low = np.split(
            words[_HEADER_WORDS:], [num_high_words, 2 * num_high_words + 1]
        )
        self._ones_before = ones_before.view(np.int64)
        self._zeros_before = 64 * np.arange(num_high_words + 1) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self._select(index, True) - index << self._width | self._low_bits(index)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._width, self._zeros_before[-1] - 1)
        low = targets & (1 << self._width) - 1
        # Values with the same high bits lie between two consecutive zeros of the unary code.
        bucket_end = self._select(high, False) - high
        left = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0
        )
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            middle = left[active] + right[active] >> 1
            below_target = self._low_bits(middle) < low[active]
            left[active] = np.where(below_target, middle + 1, left[active])
            right[active] = np.where(below_target, right[active], middle)
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low_bits(left) == low)

    def _low_bits(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (
            self._low[word_index] >> shift
            | self._low[word_index + 1] << np.uint64(1) << 63 - shift
        )
        return bits.view(np.int64) & (1 << self._width) - 1

    def _select(self, rank: np.ndarray, bit: bool) -> np.ndarray:
        """Return the position of each ``rank``-th occurrence of ``bit`` in the unary code."""
        cumulative_counts = self._ones_before if bit else self._zeros_before
        index = np.searchsorted(cumulative_counts, rank, "right") - 1
        word = self._high[index] if bit else ~self._high[index]
        rank = (rank - cumulative_counts[index]).astype(np.uint8)
        bit_offset = np.zeros(len(rank), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = (rank >= lower_popcount).view(np.uint8)
            rank -= in_upper_half * lower_popcount
            bit_offset += in_upper_half * half_width
            word >>= in_upper_half * half_width
        return index * 64 + bit_offset + _SET_BIT_POSITIONS[word.astype(np.uint8), rank]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
        np.uint64
    )
