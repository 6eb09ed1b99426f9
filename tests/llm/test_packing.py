"""Tests for both packers (worked examples, linear search) and for token file round trips."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, avg, col

from starloom.llm import queries
from starloom.llm.packing import pack_best_fit, pack_documents, training_costs
from starloom.llm.token_files import (
    TokenShard,
    best_fit_placements,
    read_sequences,
    write_token_files,
)
from starloom.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


def test_token_ids_match_reference_split_pattern(tokenizer):
    gpt2_pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    fragments = [*"'' \n\t  sdtm7é😀.\xa0", "ll", "re", "ve", "the"]
    text = "".join(random.Random(0).choices(fragments, k=100_000)).encode()
    expected = Tokenizer(tokenizer.ranks, gpt2_pattern).encoder()(text)
    assert np.array_equal(tokenizer.encoder()(text), expected)


def test_pack_best_fit_uses_cheapest_length_per_token_then_shrinks_to_fit():
    costs = {4: 6, 8: 8, 16: 20}
    sequences, starts, lengths = pack_best_fit([9, 8, 6, 5, 2, 2], costs)
    assert (sequences, starts, lengths) == (
        [0, 1, 0, 2, 2, 3],
        [0, 0, 9, 0, 5, 0],
        [16, 8, 8, 4],
    )
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == ([0, 1, 2], [0, 0, 0], [6, 6, 6])


@given(st.lists(st.integers(1, 37)))
def test_segment_tree_best_fit_matches_linear_search(sizes):
    free_space = []
    for size, (sequence, start) in zip(
        sizes, best_fit_placements(sizes, 37), strict=True
    ):
        candidates = [space for space in free_space if space >= size]
        if not candidates:
            free_space.append(37)
        assert free_space[sequence] == min(candidates, default=37) == 37 - start
        free_space[sequence] -= size


def assert_contiguous(spans: list[tuple[int, int]]) -> int:
    """Assert that the (start, size) spans are contiguous from 0, and return the end offset."""
    end = 0
    for start, size in sorted(spans):
        assert start == end
        end += size
    return end


def assert_packed(packed, rows, costs) -> float:
    """Assert that every token is packed exactly once, and return the total sequence cost."""
    docs = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in packed.collect():
        docs[chunk.doc_id, chunk["copy"]].append((chunk.doc_offset, chunk.n_tokens))
        sequences[chunk.sequence_id, chunk.capacity].append(
            (chunk.sequence_offset, chunk.n_tokens)
        )
    assert_rows(
        [
            (doc_id, assert_contiguous(spans), len(spans))
            for (doc_id, _), spans in docs.items()
        ],
        [
            (doc_id, size, -(-size // max(costs)))
            for doc_id, size in rows
            if size and size > 0
        ],
    )
    for (_, capacity), spans in sequences.items():
        assert capacity == min(
            length for length in costs if length >= assert_contiguous(spans)
        )
    return sum(costs[capacity] for _, capacity in sequences)


def test_variable_length_packing_costs_less_than_fixed_length(spark):
    rng = random.Random(0)
    rows = [(i, int(rng.lognormvariate(6, 1.2))) for i in range(9000)] + [
        (-1, 300)
    ] * 4500
    rows += [
        (None, 5),
        (-2, None),
        (-3, 0),
        (-4, -7),
        (-5, 8192),
        (-6, 8193),
        (-7, 1_000_000),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, tokens long"))
    costs = training_costs()
    packed = pack_documents(docs, col("tokens"), costs, pieces_per_shard=3000)
    fixed_length_costs = {8192: costs[8192]}
    baseline_cost = assert_packed(
        pack_documents(docs, col("tokens"), fixed_length_costs),
        rows,
        fixed_length_costs,
    )
    assert assert_packed(packed, rows, costs) < 0.93 * baseline_cost
    total_capacity = (
        packed.select("sequence_id", "capacity")
        .distinct()
        .groupBy()
        .sum("capacity")
        .first()[0]
    )
    assert packed.groupBy().sum("n_tokens").first()[0] > 0.97 * total_capacity
    assert_rows(
        pack_documents(docs.repartition(5), col("tokens"), costs, 3000),
        collect_rows(packed),
    )


def test_packing_query_packs_every_token(spark, sample_dir, tokenizer):
    encode = tokenizer.encoder()
    texts = collect_rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    rows = [(doc_id, len(encode(text.encode()))) for doc_id, text in texts]
    assert_packed(
        queries.variable_length_packing(spark, sample_dir), rows, training_costs()
    )


def unpack_texts(sequences, tokenizer: Tokenizer) -> list[tuple]:
    """Validate sequences and reassemble the documents. Duplicates must each fit in one chunk."""
    chunks_by_doc = defaultdict(list)
    rows = []
    decoder = tokenizer.encoder()
    for row in sequences.toArrow().to_pylist():
        ids, bounds = row["input_ids"], row["cu_seqlens"]
        assert row["position_resets"] == [bound for bound in bounds if bound < len(ids)]
        assert bounds[-1] == row["n_tokens"] and set(ids[bounds[-1] :]) <= {
            tokenizer.end_id
        }
        segments = zip(row["doc_ids"], row["doc_offsets"], bounds, bounds[1:])
        for doc_id, offset, start, end in segments:
            chunks_by_doc[doc_id].append((offset, ids[start:end]))
    for doc_id, chunks in chunks_by_doc.items():
        ids = np.concatenate([chunk for _, chunk in sorted(chunks)])
        *copies, remainder = np.split(ids, np.flatnonzero(ids == tokenizer.end_id) + 1)
        assert not len(remainder)
        rows += [(doc_id, decoder.decode(copy).decode()) for copy in copies]
    return rows


def test_token_files_round_trip(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randrange(120)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate([*texts, generate_text(rng, 60_000), "-" * 1_200_000])]
    rows += [(None, "a"), *[(-1, "b")] * 150]
    index = write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer, 100, 400_000
    )
    sequences = read_sequences(spark, str(tmp_path))
    assert_rows(
        unpack_texts(sequences, tokenizer), [(i, text or "") for i, text in rows]
    )
    assert (
        index.filter(array_contains("doc_ids", -1)).select("shard").distinct().count()
        == 4
    )

    shard = TokenShard.open(str(tmp_path), 0)
    bounds = [
        row.cu_seqlens for row in index.filter("shard = 0").orderBy("row").collect()
    ]
    assert shard.input_ids.dtype == np.uint16 and shard.input_ids.shape == (
        len(bounds),
        100,
    )
    assert [row_bounds.tolist() for row_bounds in shard.segment_bounds()] == bounds
    positions = [
        [p for size in np.diff([*row, 100]) for p in range(size)] for row in bounds
    ]
    assert shard.position_ids(np.arange(len(bounds))).tolist() == positions


def test_handles_empty_input(spark, tmp_path, tokenizer):
    empty_df = documents(spark, [])
    assert_rows(pack_documents(empty_df, tokenizer.token_count()), [])
    assert_rows(write_token_files(empty_df, str(tmp_path), tokenizer), [])
    assert_rows(read_sequences(spark, str(tmp_path)), [])


def test_token_files_query_is_lossless_with_minimal_padding(
    spark, sample_dir, tokenizer
):
    sequences = queries.packed_token_files(spark, sample_dir)
    texts = collect_rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    assert_rows(unpack_texts(sequences, tokenizer), texts)
    assert sequences.agg(avg("n_tokens")).first()[0] > 0.99 * 2048
