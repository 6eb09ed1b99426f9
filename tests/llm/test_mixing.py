"""Tests for source mixing: targets against iterative redistribution, and sampling guarantees."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from starloom.llm import queries
from starloom.llm.mixing import apply_mix, cycling_weights, named_weights, plan_mix
from starloom.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mix(plan, rows) -> None:
    sizes = defaultdict(int)
    plan_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan.collect():
        plan_by_source[row.source].append(row)
    assert sum(map(len, plan_by_source.values())) == len(rows)
    for source, target in compute_expected_targets(sizes).items():
        docs = plan_by_source[source]
        assert all(d.target == pytest.approx(target) for d in docs)
        assert {d.source_size for d in docs} == {sizes[source]}
        assert (
            abs(sum(d.size * d.copies for d in docs) - target)
            <= max(d.size for d in docs) / 2
        )
        copies = [d.copies for d in docs]
        assert max(copies) <= min(min(copies) + 1, 3)


def test_sampled_source_sizes_approximate_targets(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "", None], [60, 20, 9, 1, 3, 5, 2], k=3000
    )
    rows = [
        (i, "w " * int(rng.paretovariate(1.3) * 5), s) for i, s in enumerate(sources)
    ]
    rows += [(-1 - i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (-99, None, "void")
    ]
    rows += [(-100, "w " * 200_000, "hot")]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, cycling_weights([1, 2, 3]))
    assert_mix(plan, rows)
    assert_rows(
        plan_mix(docs.repartition(7), cycling_weights([1, 2, 3])), collect_rows(plan)
    )


def test_ranks_and_allocates_many_skewed_sources_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (i, "w " * min(int(rng.paretovariate(0.6)), 3000), f"host{i}")
        for i in range(4000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_mix(
            plan_mix(make_documents_df(spark, rows), cycling_weights([1, 2, 3])), rows
        )


def test_treats_invalid_weights_as_zero_and_caps_upsampling(spark):
    docs = make_documents_df(spark, [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")])
    plan = plan_mix(docs, named_weights({"x": float("nan"), "y": -1, "z": 2}), share=5)
    assert_rows(
        plan.select("doc_id", "target", "copies"),
        [(1, 0.0, 0), (2, 0.0, 0), (3, 3.0, 3)],
    )


def test_unit_sizes_give_exact_sample_size_and_expected_inclusion_rates(spark):
    docs = make_documents_df(spark, [(i, "", "only") for i in range(12_000)])
    preference = get(lit([1, 2, 3, 50]), col("doc_id") % 4)
    plan = plan_mix(docs, lit(1), share=0.55, size=lit(1), preference=preference)
    counts = dict(collect_rows(plan.groupBy(col("doc_id") % 4).sum("copies")))
    assert sum(counts.values()) == 6600 and counts[3] == 3000
    assert [counts[group] / 3000 for group in range(3)] == pytest.approx(
        [0.2, 0.4, 0.6], abs=0.025
    )


def test_apply_mix_replicates_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c d e f", "y"),
        (3, None, "x"),
        (None, "g", "x"),
    ]
    docs = make_documents_df(spark, rows)
    mixed = apply_mix(docs, plan_mix(docs, named_weights({"x": 1, None: 5})))
    assert mixed.columns == docs.columns
    assert_rows(mixed.select("doc_id", "text", "source"), [rows[0], rows[3]] * 3)


def test_handles_empty_input(spark):
    assert_rows(plan_mix(make_documents_df(spark, []), cycling_weights([1, 2, 3])), [])


def test_query_mixes_all_documents(spark, sample_dir):
    rows = collect_rows(
        queries.read(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    result = queries.source_mix(spark, sample_dir)
    assert_mix(result, rows)
    assert result.filter("taken != size * copies").isEmpty()
