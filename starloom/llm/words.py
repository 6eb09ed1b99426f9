"""Utilities for converting text to bytes, blocks, words and shingles.

A *word* is a run of bytes delimited by ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from starloom.llm.arrays import (
    binary_column,
    byte_view,
    chunk_slices,
    splitmix64,
    offsets,
    segment_ids,
    concat_ranges,
    runs,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LOWER_CASE = bytes(range(256)).lower()

BLOCK_BYTES = 4 << 20
# Minimum size counted per row, so the byte limit also bounds a block's row count.
_ROW_BYTES = 128
_SHINGLE_BITS = 48


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``ids`` index ``vocabulary``; ``sizes`` counts words per text."""

    ids: np.ndarray
    sizes: np.ndarray
    vocabulary: pa.Array


class WeightedSets(NamedTuple):
    """Flattened sets of hashed ``elements`` with per-element ``weights`` and per-set ``sizes``."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as ``text``. Null becomes empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias("text")


def word_count(column: str = "text") -> Column:
    """Count the words in each text, returning 0 for null."""
    num_words = regexp_count(col(column), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def block_slices(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes``. An oversized text gets its own slice, unsplit."""
    return chunk_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), _ROW_BYTES), target_bytes
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by ``text`` size to bound a task's working memory."""
    for batch in batches:
        for block_slice in block_slices(batch["text"], target_bytes):
            yield batch[block_slice]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split a block of texts into lowercased, dictionary-encoded words."""
    data, bounds = byte_view(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = bounds[bounds < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    sizes = np.diff(np.searchsorted(np.flatnonzero(is_word_start), bounds))
    word_bytes = data.tobytes().translate(_LOWER_CASE, WHITE_SPACE)
    words = binary_column(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64), sizes, encoded.dictionary
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def shingle_counts(words: TokenizedTexts, width: int) -> WeightedSets:
    """Return the hashed ``width``-word shingles of each text in a block, weighted by count.

    A text with fewer than ``width`` words, even an empty one, yields one shingle of all its words.
    """
    padded_starts = offsets(words.sizes + width)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], words.sizes)] = word_hashes(
        words.vocabulary
    )[words.ids]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x100000001B3)
        hashes += padded[offset : offset + len(hashes)]
    sizes = np.maximum(words.sizes - width + 1, 1)
    shingles = splitmix64(
        hashes[concat_ranges(padded_starts[:-1], sizes)]
    ) >> np.uint64(64 - _SHINGLE_BITS)
    keys = np.sort(segment_ids(sizes) << _SHINGLE_BITS | shingles.view(np.int64))
    starts, counts = runs(keys)
    text_indices = keys[starts] >> _SHINGLE_BITS
    elements = keys[starts] & (1 << _SHINGLE_BITS) - 1
    return WeightedSets(
        elements, counts, np.bincount(text_indices, minlength=len(sizes))
    )
