"""A single shard of an n-gram model, stored as a trie of Elias-Fano encoded levels.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017).
Level ``d`` has one node per stored n-gram of ``d + 1`` words, in sorted order, and contains:

- *pointers*: the start offset of each parent node's children;
- *keys*: a node's last word id plus the last key of the preceding context, which makes the whole
  level a monotonically increasing sequence;
- *shares* and *backoffs*: the node's own probability and its backoff weight for shorter
  contexts, each quantized to one byte.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from starloom.llm import elias_fano
from starloom.llm.arrays import run_start_mask, offsets, sort_key, stable_argsort
from starloom.llm.elias_fano import EliasFano

# Sentinel id for padding past the end of a text, unknown words and words too rare to store.
NO_WORD = 0

# Codes are evenly spaced in sqrt(-log10(p)), so resolution is highest where most of the mass is.
_CODES_PER_UNIT = 64
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    10.0 ** -((np.arange(IMPOSSIBLE) / _CODES_PER_UNIT) ** 2), 0.0
)

_ROWS_PER_BATCH = 1 << 16


class TrieLevel(NamedTuple):
    """The nodes of one trie level; ``children`` holds the child count of each parent node."""

    children: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    backoffs: np.ndarray


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the index of its approximation in ``PROBABILITIES``."""
    codes = np.rint(
        np.sqrt(-np.log10(np.minimum(probabilities, 1.0))) * _CODES_PER_UNIT
    )
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def encode(levels: Iterable[TrieLevel]) -> np.ndarray:
    """Serialize levels to a uint64 array: a section size header, then four sections per level."""
    sections = []
    for level in levels:
        pointers = offsets(level.children)
        last_words = np.append(0, level.words)[pointers[1:]] * (level.children > 0)
        keys = level.words + np.repeat(offsets(last_words)[:-1], level.children)
        # Prepend a zero key so that the first context has a base and node ids start at 1.
        sections += [elias_fano.encode(pointers), elias_fano.encode(np.append(0, keys))]
        sections += [
            _pack_probability_codes(IMPOSSIBLE, level.shares),
            _pack_probability_codes(CERTAIN, level.backoffs),
        ]
    header = np.array([len(sections), *map(len, sections)], np.uint64)
    return np.concatenate([header, *sections])


class Trie:
    """Reads encoded levels in place, for example from a memory-mapped file."""

    def __init__(self, words: np.ndarray) -> None:
        num_sections = int(words[0])
        sections = np.split(
            words[num_sections + 1 :], np.cumsum(words[1:num_sections], dtype=np.int64)
        )
        self._pointers = [EliasFano(section) for section in sections[0::4]]
        self._keys = [EliasFano(section) for section in sections[1::4]]
        self._shares = [section.view(np.uint8) for section in sections[2::4]]
        self._backoffs = [section.view(np.uint8) for section in sections[3::4]]

    def look_up(self, windows: np.ndarray) -> np.ndarray:
        """Return the codes of every prefix of two or more words, for each row of word ids.

        Codes alternate between probability and backoff, ending with the full row's probability.
        A missing n-gram has probability 0 and backoff weight 1.
        """
        # Sort so that adjacent rows traverse a shared prefix only once, and for cache locality.
        order = stable_argsort(sort_key(windows.T[:2]))
        codes = np.empty((2 * windows.shape[1] - 3, len(windows)), np.uint8)
        for start in range(0, len(order), _ROWS_PER_BATCH):
            row_indices = order[start : start + _ROWS_PER_BATCH]
            codes[:, row_indices] = self._walk(windows.take(row_indices, axis=0))
        return codes.T

    def _walk(self, windows: np.ndarray) -> list[np.ndarray]:
        codes = []
        is_new_prefix = np.zeros(len(windows), bool)
        nodes = np.ones(1, np.int64)
        prefix_ids = np.zeros(len(windows), np.int64)
        for depth, words in enumerate(windows.T):
            is_new_prefix |= run_start_mask(words)
            prefix_starts = np.flatnonzero(is_new_prefix)
            nodes = self._children(
                depth, nodes[prefix_ids[prefix_starts]], words[prefix_starts]
            )
            prefix_ids = np.cumsum(is_new_prefix) - 1
            if depth > 0:
                codes.append(self._shares[depth][nodes][prefix_ids])
            if 0 < depth < windows.shape[1] - 1:
                codes.append(self._backoffs[depth][nodes][prefix_ids])
        return codes

    def _children(
        self, depth: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (context node, word) pair, or 0 if there is none."""
        pointers = self._pointers[depth]
        keys = self._keys[depth]
        valid_rows = np.flatnonzero((contexts > 0) & (words != NO_WORD))
        is_new_context = run_start_mask(contexts[valid_rows])
        parents = contexts[valid_rows][is_new_context]
        parent_indices = np.cumsum(is_new_context) - 1
        bases = keys[pointers[parents - 1]]
        last_children = pointers[parents]
        successors, is_match = keys.successor(bases[parent_indices] + words[valid_rows])
        nodes = np.zeros(len(words), np.int64)
        nodes[valid_rows] = successors * (
            is_match & (successors <= last_children[parent_indices])
        )
        return nodes


def _pack_probability_codes(missing_code: int, probabilities: np.ndarray) -> np.ndarray:
    codes = np.append(np.uint8(missing_code), quantize(probabilities))
    return np.pad(codes, (0, -len(codes) % 8)).view(np.uint64)
