"""Encode unit vectors as binary codes with iterative quantization (ITQ) for multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (CVPR 2011), and Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing" (CVPR 2012). Each code is split into *substrings*, one per
hash table. Two codes are *neighbours* if any substring differs by at most one bit and the Hamming
distance between the full codes is at most ``radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from starloom.llm.arrays import chunk_slices, concat_ranges

_ITERATIONS = 30
_MAX_SUBSTRING_BITS = 31
_CALIBRATION_PAIRS = 10_000
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class BinaryQuantizer:
    """Centres, rotates and quantizes unit vectors."""

    mean: np.ndarray
    projection: np.ndarray
    substring_bits: int
    radius: int

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one integer substring per hash table."""
        num_tables = self.projection.shape[1] // self.substring_bits
        bits = (unit_vectors - self.mean) @ self.projection[
            :, : num_tables * self.substring_bits
        ] > 0
        bit_weights = 1 << np.arange(self.substring_bits, dtype=np.int32)
        return (
            bits.reshape(len(unit_vectors), num_tables, self.substring_bits)
            @ bit_weights
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation that aligns centred points with the hypercube's vertices.

    Alternates between sign quantization and solving the orthogonal Procrustes problem.
    """
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        # Regularize towards the previous rotation to preserve directions the data doesn't constrain.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, num_bits: int, cosine: float, recall: float, seed: int
) -> BinaryQuantizer:
    """Fit a ``num_bits``-bit quantizer targeting ``recall`` for pairs with similarity ``cosine``.

    Codes longer than the vector dimension concatenate multiple rotations. Picks the longest (most
    selective) substrings that meet the recall target on calibration pairs at that exact similarity.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = l2_normalize(sample)
    # Shrink the mean so that centring a tiny sample does not collapse its vectors to zero.
    mean = unit_vectors.sum(axis=0) / (len(unit_vectors) + 10)
    centred = unit_vectors - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :num_bits]
    projections = [
        axes @ learn_rotation(centred @ axes, rng)
        for _ in range(0, num_bits, axes.shape[1])
    ]
    quantizer = BinaryQuantizer(mean, np.hstack(projections)[:, :num_bits], 1, num_bits)

    anchors, perturbed = _sample_calibration_pairs(unit_vectors, cosine, rng)
    bit_diffs = quantizer.substrings(anchors) != quantizer.substrings(perturbed)
    for width in range(min(_MAX_SUBSTRING_BITS, num_bits), 0, -1):
        distances = (
            bit_diffs[:, : num_bits // width * width]
            .reshape(len(bit_diffs), -1, width)
            .sum(axis=2)
        )
        radius = int(distances.sum(axis=1).max())
        if (distances.min(axis=1) <= 1).mean() >= recall:
            break
    return replace(quantizer, substring_bits=width, radius=radius)


def find_neighbour_pairs(
    codes: np.ndarray,
    table_idx: int,
    indexed_rows: np.ndarray,
    quantizer: BinaryQuantizer,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique neighbour row pairs whose first match is in table ``table_idx``.

    The hash table contains ``indexed_rows``. Every row probes it with its substring and with each
    variant that has one bit cleared.
    """
    keys = codes[:, table_idx]
    entries = indexed_rows[np.argsort(keys[indexed_rows], kind="stable")]
    entry_keys = keys[entries]
    next_positions = np.arange(1, len(entries) + 1)
    probes = [
        (entries, next_positions, np.searchsorted(entry_keys, entry_keys, "right"))
    ]
    for bit in range(quantizer.substring_bits):
        rows = np.flatnonzero(keys >> bit & 1)
        bounds = (
            np.searchsorted(entry_keys, keys[rows] ^ 1 << bit, side)
            for side in ("left", "right")
        )
        probes.append((rows, *bounds))
    rows, starts, ends = map(np.concatenate, zip(*probes))
    for batch in chunk_slices(ends - starts, _PAIRS_PER_BATCH):
        match_counts = ends[batch] - starts[batch]
        left = np.repeat(rows[batch], match_counts)
        right = entries[concat_ranges(starts[batch], match_counts)]
        for prev_table_idx in range(table_idx):
            is_new = (
                np.bitwise_count(
                    codes[left, prev_table_idx] ^ codes[right, prev_table_idx]
                )
                > 1
            )
            left, right = left[is_new], right[is_new]
        within_radius = (
            np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1) <= quantizer.radius
        )
        yield left[within_radius], right[within_radius]


def _sample_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated by the threshold angle in data-derived directions."""
    anchors, a, b = unit_vectors[
        rng.integers(len(unit_vectors), size=(3, _CALIBRATION_PAIRS))
    ]
    directions = l2_normalize(a - b) + l2_normalize(rng.normal(size=anchors.shape)) / 2
    directions = l2_normalize(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * directions
