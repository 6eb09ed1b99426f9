"""Tests for the utilities shared by the LLM operators."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit

from starloom.llm.arrays import (
    distinct_rows,
    merge_components,
    offsets,
    sort_key,
    stable_argsort,
)
from starloom.llm.blobs import map_array, write_array
from starloom.llm.frames import (
    TILE_COLUMNS,
    bounded_sample,
    deduplicate_by_id,
    replicate_to_tiles,
)
from starloom.llm.packets import pack, row_counts, unpack
from starloom.llm.words import shingle_counts, split_words
from tests.llm.support import documents, reference_connected_components
from tests.support import assert_rows, collect_rows

LONGS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.lists(st.text("aAb é\t\n\x0b\x1c ", max_size=30).map(str.encode), min_size=1)


@given(st.lists(st.lists(st.tuples(LONGS, st.integers(0, 300)))))
def test_pack_unpack_round_trip(groups):
    rows = np.array([row for group in groups for row in group], np.int64).reshape(-1, 2)
    payloads = pack(rows, np.array([len(group) for group in groups], np.int64))
    assert unpack(payloads, 2).tolist() == rows.tolist()
    assert row_counts(payloads, 2).tolist() == [len(group) for group in groups]


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3)))
def test_argsort_is_stable_for_any_key_width(keys):
    order = stable_argsort(np.array(keys, np.int64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 3)), st.sampled_from([1, 2**19, 2**28])
)
def test_distinct_rows_matches_numpy_across_bit_widths(rows, scale):
    matrix = np.array(rows, np.int64).reshape(-1, 3) * scale
    columns, counts = distinct_rows(list(matrix.T))
    distinct, expected = np.unique(matrix, axis=0, return_counts=True)
    assert np.array_equal(np.column_stack(columns), distinct) and np.array_equal(
        counts, expected
    )


def test_large_payload_round_trips_in_chunks():
    values = np.random.default_rng(0).zipf(1.2, 200_000)
    assert np.array_equal(unpack(pack(values)), values)


@given(TEXTS)
def test_split_words_lowercases_and_splits_on_ascii_whitespace(texts):
    words = split_words(pa.array([b"skipped", *texts])[1:])
    assert (
        words.vocabulary.take(words.ids).to_pylist() == b" ".join(texts).lower().split()
    )
    assert words.sizes.tolist() == [len(text.split()) for text in texts]


@given(TEXTS, st.integers(1, 5))
def test_counts_shingles_per_document(texts, width):
    sets = shingle_counts(split_words(pa.array(texts)), width)
    for text, weights in zip(
        texts, np.split(sets.weights, offsets(sets.sizes)[1:-1]), strict=True
    ):
        words = text.lower().split()
        counts = Counter(
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        )
        assert sorted(weights) == sorted(counts.values())


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**20, 2**40])] * 4), min_size=1))
def test_sort_key_orders_rows_exceeding_key_bit_width(rows):
    key = sort_key(np.array(rows).T)
    assert [rows[index] for index in np.argsort(key)] == sorted(rows)
    assert len(set(key)) == len(set(rows))


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_merge_components_uses_smallest_index_as_root(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    roots = merge_components(np.arange(30), left, right)
    assert dict(enumerate(roots)) == reference_connected_components(range(30), edges)


def test_written_array_is_memory_mappable_and_readable_by_numpy(tmp_path):
    path = tmp_path / "a b.npy"
    array = np.arange(12, dtype=np.uint16).reshape(3, 4)
    for _ in range(2):
        write_array(f"file:{path}", array)
    assert np.array_equal(np.load(path), array) and list(tmp_path.iterdir()) == [path]
    assert np.array_equal(map_array(str(path)), array)
    assert not map_array(f"file://{path}").flags.owndata


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "z")]
    )
    deduped = deduplicate_by_id(docs, "doc_id", "text")
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id", "text"), [(1, "b"), (2, None)])


def test_sample_is_bounded_and_deterministic(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 5000, 1, n), "id", 100))
        for n in (1, 7)
    )
    assert first == second and 70 <= len(first) <= 100


def test_tiles_are_bounded_and_cover_all_required_pairs(spark, tmp_path):
    members = spark.range(200).withColumn("bucket", (col("id") < 5).cast("int"))
    tiled = replicate_to_tiles(
        members, ["bucket"], "id", lit(1 / 20), str(tmp_path), col("id") >= 60
    )
    tiles = [
        ids
        for *_, ids in collect_rows(
            tiled.groupBy("bucket", *TILE_COLUMNS).agg(collect_list("id"))
        )
    ]
    covered_pairs = {pair for ids in tiles for pair in combinations(sorted(ids), 2)}
    assert {
        pair for pair in combinations(range(5, 200), 2) if pair[0] < 60
    } <= covered_pairs
    assert set(combinations(range(5), 2)) <= covered_pairs
    assert max(map(len, tiles)) < 65 and all(min(ids) < 60 for ids in tiles)
