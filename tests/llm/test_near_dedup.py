"""Tests for DartMinHash accuracy, and for near-duplicate clustering against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import near_dedup, queries
from starloom.llm.dart_minhash import compute_signatures
from starloom.llm.near_dedup import drop_near_duplicates, find_duplicate_classes
from starloom.llm.words import WeightedSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
)
from tests.support import assert_rows, collect_rows


def make_weighted_sets(*weights: np.ndarray) -> WeightedSets:
    elements = [np.flatnonzero(row) for row in weights]
    values = np.concatenate([row[row > 0] for row in weights])
    return WeightedSets(
        np.concatenate(elements), values, np.array([len(e) for e in elements])
    )


@pytest.mark.parametrize("elements, scale", [(1, 3), (5, 0.2), (40, 300), (20_000, 1)])
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    a = rng.exponential(scale, elements)
    b = a * rng.choice([0, 0.7, 1, 1.5], elements, p=[0.1, 0.3, 0.3, 0.3])
    sig_a, sig_b = compute_signatures(make_weighted_sets(a, b), 4096)
    assert (
        abs((sig_a == sig_b).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
        < 0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    a = np.array([1.0, 0, 2])
    b = np.arange(5000.0)
    empty = np.zeros(1)
    signatures = compute_signatures(make_weighted_sets(b, empty, a), 64)
    assert np.array_equal(
        signatures[2], compute_signatures(make_weighted_sets(a), 64)[0]
    )
    assert np.isinf(signatures[1]).all() and np.isfinite(signatures[[0, 2]]).all()


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        shingles[doc_id] = {
            hash((shingle, n)) for shingle in counts for n in range(counts[shingle])
        }

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return intersection_size / (len(a) + len(b) - intersection_size) >= 0.8

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return [
        (i, root, i == root)
        for i, root in reference_connected_components(shingles, edges).items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("texts_per_chunk", [1024, 6])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, texts_per_chunk):
    monkeypatch.setattr(near_dedup, "_TEXTS_PER_CHUNK", texts_per_chunk)
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 100)
    texts = [generate_text(rng, 150)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(2, 7)) for _ in range(120)
    ]
    texts += [f"{boilerplate} {generate_text(rng, 30)}" for _ in range(60)] + [
        generate_text(rng, 40)
    ] * 100
    texts += [
        *EDGE_CASE_TEXTS,
        "X",
        "a b c",
        "a  B c",
        "spam " * 100,
        "spam " * 90,
        "spam " * 30,
    ]
    texts += [
        long_text := generate_text(rng, 50_000),
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    texts_by_id = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    assert_rows(
        find_duplicate_classes(documents(spark, texts_by_id.items())),
        brute_force_dedup(texts_by_id),
    )


def test_finds_duplicate_pair_when_neither_matches_bucket_pivot(spark):
    rng = random.Random(3)
    text = generate_text(rng, 100)
    rows = [(doc_id, f"{text} end{doc_id}") for doc_id in range(20)]
    rows += [(20, f"{text} a a b"), (21, f"{text} b a")]
    config = near_dedup.SimilarityConfig(
        threshold=0.99, shingle_words=1, bands=2, rows=1
    )
    classes = find_duplicate_classes(documents(spark, rows), config)
    assert_rows(classes.filter("not kept"), [(21, 20, False)])


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rows = [(5, "a"), (5, "a"), (2, "A"), (3, None), (4, ""), (None, "b"), (7, "c")]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id", "text"), [(2, "A"), (3, None), (7, "c")])


def test_handles_empty_input(spark):
    assert_rows(find_duplicate_classes(documents(spark, [])), [])


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert_rows(
        queries.near_duplicate_classes(spark, sample_dir), brute_force_dedup(texts)
    )
