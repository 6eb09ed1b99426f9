"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (TCS 2007). Only suffixes
whose position modulo ``PERIOD`` is in ``COVER`` (about one in seven) are fully ranked. For any two
positions, a common shift smaller than ``PERIOD`` moves both to sampled positions. Two suffixes that
tie on their first ``PERIOD`` bytes can therefore be ordered by comparing two ranks, regardless of
their common prefix length, and each bucket of suffixes can be sorted independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import run_start_mask, runs

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_REMAINDERS = np.arange(PERIOD)
_REACHES_COVER = np.isin((_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, COVER)
_COMMON_STEP = np.argmax(
    _REACHES_COVER[:, None, :] & _REACHES_COVER[None, :, :], axis=2
)
_COVER_INDEX = np.searchsorted(COVER, _REMAINDERS)
_OVERSAMPLING = 32


class SuffixSorter:
    """Sorts the suffixes of a byte string one bucket at a time to limit memory use."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._heads = sliding_window_view(np.pad(text, (0, PERIOD)), PERIOD)
        self._ranks = self._rank_sample()

    def buckets(self, positions: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``size``."""
        num_buckets = -(-len(positions) // size)
        sample_size = min(len(positions), num_buckets * _OVERSAMPLING)
        sample = self.sort(
            np.random.default_rng(0).choice(positions, sample_size, replace=False)
        )
        splitters = sample[
            np.arange(1, num_buckets) * sample_size // max(num_buckets, 1)
        ]
        bucket_ids = np.empty(len(positions), np.int32)
        for start in range(0, len(positions), size):
            bucket_ids[start : start + size] = self._count_below(
                splitters, positions[start:][:size]
            )
        for bucket_id in range(num_buckets):
            yield self.sort(positions[bucket_ids == bucket_id])

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort positions lexicographically by suffix. The positions must be distinct."""
        ordered, is_group_start = self._sort_by_head(positions)
        rng = np.random.default_rng(0)
        # Run a vectorized quicksort over all groups of tied suffixes.
        tied = _filter_tied_slots(np.arange(len(ordered)), is_group_start)
        while len(tied):
            group_ids = np.cumsum(is_group_start[tied]) - 1
            starts, sizes = runs(group_ids)
            members = ordered[tied]
            pivots = members[starts + rng.integers(sizes)][group_ids]
            side = np.where(
                members == pivots, 1, np.where(self._below(members, pivots), 0, 2)
            )
            order = np.argsort(3 * group_ids + side, kind="stable")
            ordered[tied] = members[order]
            is_group_start[tied] |= run_start_mask(side[order])
            tied = _filter_tied_slots(tied, is_group_start)
        return ordered

    def _below(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts first, given equal ``PERIOD``-byte prefixes."""
        shift = _COMMON_STEP[left % PERIOD, right % PERIOD]
        return (
            self._ranks[_sample_index(left + shift)]
            < self._ranks[_sample_index(right + shift)]
        )

    def _count_below(self, splitters: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that are smaller than each suffix, using binary search."""
        bounds = self._head(splitters)
        prefixes = self._head(positions)
        low = np.searchsorted(bounds, prefixes)
        high = np.searchsorted(bounds, prefixes, "right")
        while len(tied := np.flatnonzero(low < high)):
            mid = (low[tied] + high[tied]) // 2
            is_less = self._below(splitters[mid], positions[tied])
            low[tied] = np.where(is_less, mid + 1, low[tied])
            high[tied] = np.where(is_less, high[tied], mid)
        return low

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, starting from ``PERIOD`` bytes."""
        positions = (np.arange(0, self._size + PERIOD, PERIOD)[:, None] + COVER).ravel()
        # Past the end of the text, later positions rank lower so a suffix precedes its extensions.
        ranks = self._size - 1 - positions
        ordered, is_group_start = self._sort_by_head(positions[positions < self._size])
        tied, prefix_len = np.arange(len(ordered)), PERIOD
        while len(tied):
            ranks[_sample_index(ordered[tied])] = np.maximum.accumulate(
                tied * is_group_start[tied]
            )
            tied = _filter_tied_slots(tied, is_group_start)
            members = ordered[tied]
            next_rank = self._size - 1 - (members + prefix_len)
            next_rank[next_rank >= 0] = ranks[
                _sample_index(members[next_rank >= 0] + prefix_len)
            ]
            sort_key = (
                ranks[_sample_index(members)] * 2 * (self._size + prefix_len)
                + next_rank
            )
            order = np.argsort(sort_key)
            ordered[tied] = members[order]
            is_group_start[tied] = run_start_mask(sort_key[order])
            prefix_len *= 2
        return ranks

    def _sort_by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._head(positions)
        order = np.argsort(prefixes, kind="stable")
        return positions[order], run_start_mask(prefixes[order])

    def _head(self, positions: np.ndarray) -> np.ndarray:
        """Return the first ``PERIOD`` bytes of each suffix as a fixed-width sort key."""
        return self._heads[positions].view(f"S{PERIOD}").ravel()


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]


def _filter_tied_slots(slots: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Drop singleton groups from ``slots``, which must contain only complete groups."""
    is_first = is_group_start[slots]
    return slots[~(is_first & np.roll(is_first, -1))]
