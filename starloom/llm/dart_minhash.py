"""DartMinHash signatures for estimating the weighted Jaccard similarity of sparse weighted sets.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has a
weight-rank plane containing pseudorandom points (*darts*) whose positions depend only on hashes. A
dart *hits* a set if it falls within the weight of one of the set's elements. Each dart maps to one
signature coordinate, which keeps its lowest-ranked hit. Two sets match on a coordinate if and only
if the lowest-ranked dart in their union is also in their intersection.

The plane is divided into dyadic *regions*, each subdivided into *areas* with one dart on average.
Only areas within a set's weights and rank limit are visited. A signature of length ``k`` therefore
costs about ``k log k`` plus the number of elements, rather than their product.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import exp, factorial, log

import numpy as np

from starloom.llm.arrays import (
    chunk_slices,
    splitmix64,
    offsets,
    segment_ids,
    concat_ranges,
    assign_shards,
)
from starloom.llm.words import WeightedSets

# CDF of the number of darts per area: Poisson with mean 1.
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(15)])
_DARTS_PER_BATCH = 1 << 17


def compute_signatures(
    sets: WeightedSets, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate. The rank also identifies the dart.

    Weights must be positive, and performance is best when the smallest are close to 1. Empty sets
    get infinite ranks.
    """
    signatures = np.full((len(sets.sizes), num_hashes), np.inf)
    starts = offsets(sets.sizes)
    total_weights = np.bincount(segment_ids(sets.sizes), sets.weights, len(sets.sizes))
    element_hashes = splitmix64(splitmix64(sets.elements) + np.uint64(seed))
    # This many hits usually fills every coordinate. Incomplete sets are retried with twice as many.
    target_hits = num_hashes * (log(num_hashes) + 2)
    pending_sets = np.flatnonzero(sets.sizes)
    while len(pending_sets):
        for batch in chunk_slices(
            sets.sizes[pending_sets] + int(target_hits), _DARTS_PER_BATCH
        ):
            batch_sets = pending_sets[batch]
            indices = concat_ranges(starts[batch_sets], sets.sizes[batch_sets])
            set_ids = np.repeat(batch_sets, sets.sizes[batch_sets])
            rank_limits = target_hits / total_weights[set_ids]
            for element_idx, dart_hashes, ranks in _generate_darts(
                element_hashes[indices], sets.weights[indices], rank_limits
            ):
                flat_idx = set_ids[element_idx] * num_hashes + assign_shards(
                    dart_hashes, num_hashes
                )
                np.minimum.at(signatures.ravel(), flat_idx, ranks)
        pending_sets = pending_sets[np.isinf(signatures[pending_sets]).any(axis=1)]
        target_hits *= 2
    return signatures


def _generate_darts(
    element_hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element indices, hashes, ranks) per region for darts within weight and rank limits."""
    for weight_level in count():
        active_idx = np.flatnonzero(weights > 2**weight_level - 1)
        if not len(active_idx):
            return
        for rank_level in count():
            active_idx = active_idx[rank_limits[active_idx] > 2**rank_level - 1]
            if not len(active_idx):
                break
            element_idx, dart_hashes, ranks = _generate_region_darts(
                element_hashes[active_idx],
                weights[active_idx],
                rank_limits[active_idx],
                weight_level,
                rank_level,
            )
            yield active_idx[element_idx], dart_hashes, ranks


def _generate_region_darts(
    element_hashes: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dart hits in the region starting at ``2**level - 1`` on each axis."""
    width, height = 2**weight_level, 2**rank_level
    # Each element's extent into the region along each axis, in units of areas.
    weight_extents = (weights - (width - 1)) * (height / width)
    rank_extents = (rank_limits - (height - 1)) * (width / height)
    num_cols = np.minimum(np.ceil(weight_extents), height).astype(np.int64)
    num_rows = np.minimum(np.ceil(rank_extents), width).astype(np.int64)
    element_idx = segment_ids(num_cols * num_rows)
    col_idx, row_idx = np.divmod(
        concat_ranges(0, num_cols * num_rows), num_rows[element_idx]
    )
    area_keys = (weight_level << 56 | rank_level << 48) + col_idx * width + row_idx
    area_hashes = splitmix64(element_hashes[element_idx] + area_keys.view(np.uint64))
    dart_counts = np.searchsorted(_POISSON_CDF, _hash_to_unit_interval(area_hashes))

    area_idx = segment_ids(dart_counts)
    rank_hashes = splitmix64(
        area_hashes[area_idx] + concat_ranges(0, dart_counts).view(np.uint64)
    )
    dart_hashes = splitmix64(rank_hashes)
    element_idx = element_idx[area_idx]
    weight_pos = col_idx[area_idx] + _hash_to_unit_interval(
        dart_hashes << np.uint64(32)
    )
    rank_pos = row_idx[area_idx] + _hash_to_unit_interval(rank_hashes)
    hit_idx = np.flatnonzero(
        (weight_pos < weight_extents[element_idx])
        & (rank_pos < rank_extents[element_idx])
    )
    return (
        element_idx[hit_idx],
        dart_hashes[hit_idx],
        height - 1 + rank_pos[hit_idx] * (height / width),
    )


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
