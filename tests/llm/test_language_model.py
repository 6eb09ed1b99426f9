"""Tests for the n-gram language model against pure-Python and SQL reference implementations."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starloom.llm import elias_fano, language_model, queries
from starloom.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from starloom.llm.ngram_trie import PROBABILITIES, quantize
from starloom.llm.queries_sql import UNIGRAM_SCORES
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sql_rows
from tests.support import assert_rows, collect_rows

VALUES = st.lists(st.integers(0, 2**50) | st.integers(0, 200))


@given(VALUES, VALUES)
def test_elias_fano_indexing_and_search_match_sorted_list(values, targets):
    values, targets = sorted(values), targets + values
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert encoded[np.arange(len(encoded))].tolist() == values
    indices, is_match = encoded.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_encoding_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert elias_fano.encode(values).nbytes * 8 / len(values) < 16


def test_quantization_error_is_bounded():
    exact = 10 ** -np.linspace(0, 12, 1000)
    assert np.abs(np.log10(PROBABILITIES[quantize(exact)] / exact)).max() < 0.06


def tokens_of(text: str | None) -> list[bytes]:
    return [b"", *(text or "").encode().lower().split(), b""]


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram model."""

    def __init__(self, texts, order, discount, strength, rounded=True):
        self.order = order
        self.discount = discount
        self.strength = strength
        self.rounded = rounded
        self.counts, self.shared = Counter(), Counter()
        for tokens in map(tokens_of, texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[i:end]) for i in range(max(end - order, 0), end)
                )
        for ngram, count in self.counts.items():
            self.shared[ngram[:-1]] += max(count - discount, 0)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[(word,)] for word in self.words)

    def stored(self, probability):
        if not self.rounded or not probability:
            return probability
        return PROBABILITIES[quantize(np.array(probability))]

    def probability(self, context, word):
        if not context:
            return (self.counts[(word,)] + 0.1) / (
                self.total + 0.1 * (len(self.words) + 1)
            )
        denominator = self.counts[context] + self.strength
        discounted_prob = (
            max(self.counts[(*context, word)] - self.discount, 0) / denominator
        )
        backoff = self.stored(1 - self.shared[context] / denominator)
        return self.stored(discounted_prob) + backoff * self.probability(
            context[1:], word
        )

    def row(self, doc_id, text):
        tokens = tokens_of(text)
        contexts = [
            tuple(tokens[max(i - self.order + 1, 0) : i]) for i in range(1, len(tokens))
        ]
        return (
            doc_id,
            len(contexts),
            sum(self.counts[(word,)] > 0 for word in tokens[1:]),
            sum(log10(self.probability((), word)) for word in tokens[1:]),
            sum(
                log10(min(self.probability(*pair), 1))
                for pair in zip(contexts, tokens[1:])
            ),
        )


def generate_corpus(seed: int, count: int) -> list[str | None]:
    rng = random.Random(seed)
    return (
        [generate_text(rng, rng.randrange(40), 30) for _ in range(count)]
        + EDGE_CASE_TEXTS
        + ["of the " * 400]
    )


def test_smoothed_probabilities_sum_to_one_per_context():
    model = ReferenceModel(generate_corpus(0, 100), 3, 1.0, 5.0, rounded=False)
    for context in [(b"of", b"the"), (b"",), (b"k", b"k"), (b"never", b"seen")]:
        probabilities = [
            model.probability(context, word) for word in [*model.words, b"unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, discount, strength", [(2, 1.0, 100.0), (3, 1.0, 5.0), (5, 0.6, 1)]
)
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, discount, strength
):
    monkeypatch.setattr(language_model, "_COMMON_COUNT", 100)
    train_texts = generate_corpus(1, 150)
    docs = documents(spark, enumerate(train_texts))
    train_language_model(docs, str(tmp_path), order, discount, strength)
    eval_rows = [
        *enumerate(generate_corpus(2, 40)),
        (None, "new words of the kind"),
        (0, "k"),
        (0, "k"),
    ]
    reference = ReferenceModel(train_texts, order, discount, strength)
    result = score_texts(
        documents(spark, eval_rows), load_language_model(spark, str(tmp_path))
    )
    assert_rows(result, [reference.row(*row) for row in eval_rows])


@pytest.mark.parametrize("learnt_ids", [range(0, 200, 2), range(0)])
def test_train_and_score_trains_on_subset_and_scores_all_rows(
    spark, tmp_path, learnt_ids
):
    rows = [*enumerate(generate_corpus(1, 150)), (None, "new words of the kind")]
    train_filter = col("doc_id").isin(*learnt_ids)
    _, result = language_model.train_and_score(
        documents(spark, rows), train_filter, str(tmp_path)
    )
    reference = ReferenceModel(
        [text for i, text in rows if i in learnt_ids], 3, 1.0, 100.0
    )
    assert_rows(result, [reference.row(*row) for row in rows])


def test_text_longer_than_block_is_fully_scored(spark, tmp_path):
    docs = documents(spark, [(1, "alpha beta gamma " * 400_000), (2, "alpha beta")])
    result = (
        score_texts(docs, train_language_model(docs, str(tmp_path)))
        .orderBy("doc_id")
        .first()
    )
    assert result.n_tokens == result.n_known == 1_200_001
    assert result.base_score < -500_000 and -1000 < result.score < 0


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df, str(tmp_path))
    assert_rows(score_texts(empty_df, model), [])
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    with pytest.raises(FileExistsError):
        train_language_model(empty_df, str(tmp_path))


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_set(
    spark, sample_dir
):
    result = queries.language_model_scores(spark, sample_dir)
    docs = queries.read(spark, sample_dir, "documents").toArrow()
    held_out = [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    expected = sorted(sql_rows(UNIGRAM_SCORES, documents=docs, folds=folds))
    assert np.allclose(sorted(collect_rows(result.drop("score"))), expected, rtol=1e-11)
    base_score, score = (
        result.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert base_score < score < 0
