"""Tests for connected components, spelling clusters and replay detection against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from starloom.operators import components
from starloom.quality.places import spelling_clusters
from starloom.quality.replays import find_replayed_files
from starloom.queries import quality, quality_sql
from starloom.schema import PLACE
from starloom.sources.tables import TableFolder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    add_row_numbers,
    sql_rows,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def brute_force_clusters(places: list[tuple]) -> list[tuple]:
    complete_places = [place for place in places if None not in place]
    edges = [
        (a[0], b[0])
        for a, b in combinations(complete_places, 2)
        if a[2] == b[2] and within_one_edit(a[1], b[1])
    ]
    roots = reference_connected_components([place[0] for place in places], edges)
    sizes = Counter(roots.values())
    return [(place_id, root, sizes[root]) for place_id, root in roots.items()]


def test_connected_components_match_reference_on_random_graph(spark):
    rng = Random(5)
    edges = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(220)]
    roots = reference_connected_components(range(-150, 150), edges)
    result_df = components.connected_components(
        make_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, shuffled):
    nodes = Random(5).sample(range(1000), 1000) if shuffled else range(1000)
    calls, small_star = [], components._small_star
    monkeypatch.setattr(
        components, "_small_star", lambda e: calls.append(1) or small_star(e)
    )
    result_df = components.connected_components(
        make_df(spark, list(pairwise(nodes)), "a long, b long")
    )
    assert_rows(result_df, [(node, 0) for node in range(1, 1000)])
    assert len(calls) <= 12


def test_spelling_clusters_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(sql_rows("SELECT * FROM ubicacion", data_dir))
    assert_rows(quality.place_spelling_clusters(spark, data_dir), expected)


def test_spelling_clusters_match_brute_force_on_similar_short_names(spark):
    rng = Random(2)
    cities = ["".join(rng.choices("aA😀 é", k=rng.randint(0, 6))) for _ in range(400)]
    cities += [
        "x" * 2000,
        "x" * 999 + "y" + "x" * 1000,
        "x" * 1998,
        "qrst",
        "qsrt",
        None,
    ]
    places = add_row_numbers(
        (city, province) for city in cities for province in rng.sample("NSE", 2)
    )
    result_df = spelling_clusters(make_df(spark, places, PLACE.schema))
    assert_rows(result_df, brute_force_clusters(places))


def test_replay_detection_is_exact_when_all_hashes_collide(spark, odd_dir):
    file_names = [
        "sent.csv",
        "sent again.csv",
        "sent doubled.csv",
        "sent otherwise doubled.csv",
    ]
    file_names += [
        "marked.csv",
        "short header.csv",
        "broken header.csv",
        "marked late.csv",
    ]
    lines_df = TableFolder(spark, odd_dir)["lineas_csv"].filter(
        col("archivo").isin(file_names)
    )
    sql = f"SELECT * FROM ({quality_sql.REPLAYED_FILES}) WHERE archivo IN {tuple(file_names)}"
    assert_matches_sql(
        find_replayed_files(lines_df, line_hash=lambda line: lit(0)), sql, odd_dir
    )
