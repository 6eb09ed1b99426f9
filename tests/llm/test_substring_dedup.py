"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.substring_dedup import (
    remaining_bytes,
    remove_repeats,
    find_repeated_spans,
)
from starloom.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, collect_rows

UNITS = st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"aab\0"])


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(st.lists(st.tuples(UNITS, st.integers(1, 150))), st.integers(20, 400))
def test_sorts_suffixes_into_bounded_buckets(repeats, bucket_size):
    text = b"".join(unit * count for unit, count in repeats[:8])
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert [start for bucket in buckets for start in bucket] == expected
    assert all(len(bucket) <= 2 * bucket_size for bucket in buckets)


def brute_force_dedup(texts: dict[int, str | None], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, x in zip(data, removal_mask) if not x),
            )
        )
    return rows


def assert_matches_brute_force(
    spark, texts: dict[int, str | None], length: int
) -> None:
    rows = collect_rows(remaining_bytes(documents(spark, texts.items()), length))
    actual = [
        (i, size, tuple(map(tuple, spans)), bytes(remaining))
        for i, size, spans, remaining in rows
    ]
    assert_rows(actual, brute_force_dedup(texts, length))


@pytest.mark.parametrize("length", [1, 7, 100])
def test_substring_dedup_matches_brute_force(spark, length):
    rng = random.Random(length)
    passages = [generate_text(rng, 60) for _ in range(5)]
    excerpts = (rng.choice(passages)[: rng.randrange(90, 130)] for _ in range(150))
    texts = [
        generate_text(rng, rng.randrange(50)) + excerpt + generate_text(rng, 9)
        for excerpt in excerpts
    ]
    texts += [
        *texts[:5],
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "é" * 99,
        "z" * 100,
        "y" * 101,
        passages[0] * 3,
    ]
    texts += [generate_text(rng, 40_000) + passages[1] + "w" * 70_000]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    assert_matches_brute_force(spark, dict(zip(ids, texts)), length)


def test_substring_dedup_matches_brute_force_with_shared_boilerplate(spark):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 40)[:85]
    texts = {
        i: generate_text(rng, 8, 20) + boilerplate + generate_text(rng, 8, 20)
        for i in range(6000)
    }
    assert_matches_brute_force(spark, texts, 100)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(1), 100)[:150]
    docs = documents(spark, [(1, text[:75]), (2, text[75:]), (3, text)], partitions=1)
    assert_rows(find_repeated_spans(docs), [])


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    rows = [
        (1, "é123456è"),
        (2, "aĩ123456éb"),
        (2, ""),
        (3, None),
        (4, "123456"),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated_docs = remove_repeats(docs, 6)
    assert deduplicated_docs.columns == docs.columns
    assert_rows(
        deduplicated_docs.select("doc_id", "text", "spans"),
        [
            (1, "é123456è", "extra"),
            (2, "ab", "extra"),
            (3, None, "extra"),
            (4, "", "extra"),
        ],
    )


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, {}, 100)


def test_repeated_substrings_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_dedup(texts, 100)
    ]
    assert_rows(queries.repeated_substrings(spark, sample_dir), expected)
