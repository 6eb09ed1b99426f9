"""Tests for embedding deduplication and the top-k join against brute-force references."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.binary_codes import fit_quantizer, learn_rotation, l2_normalize
from starloom.llm.embedding_dedup import find_duplicate_vectors
from starloom.llm.knn_join import plan_groups, top_inner_products
from starloom.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.llm.support import embeddings, reference_connected_components, sql_rows
from tests.support import assert_rows, make_df, collect_rows


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    noise = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def make_invalid_vectors(dim: int) -> list:
    return [None, [], [1.0], [None] + [1.0] * (dim - 1), [nan] * dim, [-inf] * dim]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = l2_normalize(vectors.astype(np.float32))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [(i, degree, roots[i], roots[i] == i) for i, degree in degrees]


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.1, 3, 16)
    learned_rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(16))
    assert (
        np.abs(points @ learned_rotation).sum()
        > 1.01 * np.abs(points @ random_rotation).sum()
    )


def test_bits_are_balanced_on_uncentered_data():
    vectors = np.random.default_rng(0).normal(size=(3000, 24)) + 1
    quantizer = fit_quantizer(vectors, 96, 0.93, 0.99, 0)
    codes = quantizer.substrings(l2_normalize(vectors))
    bit_means = np.array(
        [(codes >> bit & 1).mean(axis=0) for bit in range(quantizer.substring_bits)]
    )
    assert np.abs(bit_means - 0.5).max() < 0.06


@pytest.mark.parametrize("offset", [0, 0.8])
def test_high_recall_at_threshold_without_false_positives(spark, offset):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1500, 64)) + offset)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:1000], 0.9301),
            rotate_vectors(rng, base[1000:], 0.9299),
        ]
    )
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    duplicates_df = find_duplicate_vectors(embeddings(spark, rows)).filter("not kept")
    duplicate_ids = {vec_id for (vec_id,) in collect_rows(duplicates_df, "vec_id")}
    assert duplicate_ids <= set(range(1500, 2500)) and len(duplicate_ids) >= 980


@pytest.mark.parametrize("cell_size", [2048, 16])
def test_degrees_and_components_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(200, 32)))
    chain = [base[:1]]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.955))
    cluster = rotate_vectors(rng, np.repeat(base[1:2], 150, axis=0), 0.995)
    vectors = np.vstack(
        [base, *chain, cluster, np.repeat(cluster[:2], 40, axis=0), base[5:9] * 1e30]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, vector.tolist(), 0) for i, vector in zip(ids, vectors)]
    rows += [(-1, base[3].tolist(), 1)]
    edge_case_rows = [
        (1000 + i, vector, 0)
        for i, vector in enumerate([*make_invalid_vectors(32), [0.0] * 32] * 2)
    ]
    edge_case_rows += [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    df = embeddings(spark, [*rows, *edge_case_rows, rows[7], (None, rows[7][1], 0)])
    expected = brute_force_dedup(rows) + [(i, 0, i, True) for i, _, _ in edge_case_rows]
    assert_rows(
        find_duplicate_vectors(df, cell_size=cell_size, recall=0.9999), expected
    )


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(queries.read(spark, sample_dir, "embeddings"))
    assert_rows(
        queries.embedding_duplicates(spark, sample_dir), brute_force_dedup(rows)
    )


def brute_force_top_k(
    query_rows: list[tuple], data_rows: list[tuple], k: int
) -> list[tuple]:
    top_k = []
    for query_id, query, _ in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v, _ in data_rows
            if i != query_id
        ]
        top_k += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize("spread, scale", [(2, 1), (60, 1), (2, 5_000_000)])
def test_top_k_join_matches_brute_force(spark, spread, scale):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-100, 100, (12, 6))
    vectors = centres[rng.integers(12, size=600)] + rng.integers(
        -spread, spread, (600, 6)
    )
    vectors = np.vstack(
        [vectors, np.repeat(vectors[:1], 300, axis=0), np.zeros((5, 6), int)]
    )
    rows = [
        (i, (v * scale).tolist(), 0)
        for i, v in zip(rng.permutation(905).tolist(), vectors)
    ]
    query_df = embeddings(spark, rows[::4], "long")
    data_df = embeddings(spark, rows, "long")
    partition_options = {"pivots": 24, "group_size": 30, "block_size": 200}
    result_df = top_inner_products(
        query_df, data_df, 5, skip_same_id=True, **partition_options
    )
    assert_rows(result_df, brute_force_top_k(rows[::4], rows, 5))


def test_data_is_not_replicated_to_distant_groups(spark):
    cell_distances = [(cell, 0.01 * n) for cell in range(3) for n in range(5)]
    df = make_df(spark, cell_distances, "cell long, distance double")
    groups, routes = plan_groups(df, df, np.eye(3), 3, group_size=5)
    required_routes = routes.filter("least <= 0.04").select("cell", "group")
    assert_rows(required_routes, collect_rows(groups, "cell", "group"))


def test_top_k_join_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    rows = [(1, [0.5, 1.0], 0), (2, [-1.0, 0.25], None), (3, [0.0, 0.0], 0)]
    invalid_rows = [
        (10 + i, vector, 0) for i, vector in enumerate(make_invalid_vectors(2))
    ]
    df = embeddings(spark, [*rows, *invalid_rows, rows[0], (None, [9.0, 9.0], 0)])
    assert_rows(
        top_inner_products(df, df, 5, skip_same_id=True),
        brute_force_top_k(rows, rows, 5),
    )


def test_handles_empty_and_single_row_inputs(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [2.0], 0)])
    assert_rows(find_duplicate_vectors(empty_df), [])
    assert_rows(find_duplicate_vectors(single_row_df), [(1, 0, 1, True)])
    assert_rows(top_inner_products(single_row_df, single_row_df, 5), [(1, 1, 1, 4.0)])
    assert_rows(top_inner_products(single_row_df, empty_df, 5), [])
    assert_rows(top_inner_products(empty_df, single_row_df, 5), [])


def test_nearest_embeddings_query_matches_sql(spark, sample_dir):
    table = queries.read(spark, sample_dir, "embeddings").toArrow()
    expected = sql_rows(NEAREST_EMBEDDINGS, embeddings=table)
    assert_rows(queries.nearest_embeddings(spark, sample_dir), expected)
