"""Tests for positive-unlabelled learning: class prior estimation and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit

from starloom.llm import queries
from starloom.llm.pu_learning import estimate_prior, fit_non_negative, estimate_risks
from starloom.llm.quality import filter_by_score, train_quality_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, collect_rows


def sample_mixture(
    rng: np.random.Generator, count: int, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    is_positive = rng.random(count) < prior
    points = rng.normal(size=(count, 2)) + np.where(is_positive, 2, -2)[:, None]
    return np.column_stack([points, np.ones(count)]), is_positive


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    (positives, _), (unlabelled, is_positive) = sample_mixture(
        rng, 3000, 1
    ), sample_mixture(rng, 9000, prior)
    bins = np.linspace(-12, 12, 200)
    estimated_prior = estimate_prior(
        *(np.histogram(x[:, :2].sum(axis=1), bins)[0] for x in (positives, unlabelled))
    )
    weights = fit_non_negative(positives, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert ((unlabelled @ weights > 0) == is_positive).mean() > 0.985


def test_overfitting_does_not_drive_negative_risk_below_zero():
    rng = np.random.default_rng(1)
    positives, unlabelled = (
        np.column_stack([rng.normal(size=(n, 200)), np.ones(n)]) for n in (30, 60)
    )
    _, negative_risk = estimate_risks(
        fit_non_negative(positives, unlabelled, 0.5), positives, unlabelled, 0.5
    )
    assert negative_risk > -0.05


def generate_mixed_quality_docs(count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every fourth text is deliberately corrupted."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 80,
    ]
    texts = (generate_text(rng, rng.randrange(20, 300)) for _ in range(count))
    return [
        (i, text if i % 4 else rng.choice(corruptions)(text))
        for i, text in enumerate(texts)
    ]


def test_filter_drops_low_quality_docs_and_preserves_columns(spark):
    docs = documents(spark, generate_mixed_quality_docs(1200))
    trusted_docs = docs.filter("doc_id % 4 = 1")
    model = train_quality_model(docs, trusted_docs.union(trusted_docs), sample_size=500)
    filtered_docs = filter_by_score(docs, model)
    assert model.prior == pytest.approx(0.75, abs=0.04)
    assert filtered_docs.columns == docs.columns
    assert_rows(filtered_docs.select("doc_id"), [(i,) for i in range(1200) if i % 4])


def test_edge_case_scores_depend_only_on_text(spark):
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, ""),
        (1, ""),
        (2, "word " * 1_000_000),
    ]
    docs = documents(spark, generate_mixed_quality_docs(80) + edge_case_rows)
    model = train_quality_model(docs, docs.filter("doc_id % 4 = 3 or doc_id is null"))
    scores = collect_rows(docs.select(coalesce("text", lit("")), model.score()))
    assert len(scores) == 90 and all(0 <= score <= 1 for _, score in scores)
    assert {score for text, score in scores if not text.strip()} == {0}


@pytest.mark.parametrize("rows", [[], [(1, "a"), (None, "b")]])
def test_scores_default_to_one_half_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    model = train_quality_model(docs, documents(spark, [(9, "absent")]))
    assert_rows(docs.select(model.score()), [(0.5,)] * len(rows))


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    scored_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predictions = collect_rows(scored_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in predictions
                    if actual == label
                ]
            )
            > 0.95
        )
    assert (
        queries.trusted_documents(spark, sample_dir)
        .filter(queries.held_out(5))
        .isEmpty()
    )
