"""A document quality classifier trained on trusted positives, without negative labels.

It uses only structural features: byte classes, word lengths and repetition. These generalize
across languages and topics.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, floor, lit

from starloom.llm.arrays import (
    byte_view,
    run_start_mask,
    matrix_to_column,
    column_to_matrix,
    offsets,
    segment_ids,
)
from starloom.llm.frames import bounded_sample
from starloom.llm.logistic import fit_logistic, sigmoid
from starloom.llm.pu_learning import estimate_prior, fit_non_negative
from starloom.llm.words import block_slices, shingle_counts, split_words, text_bytes

# Byte classes whose frequencies are features. All other bytes, such as symbols, form one more.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# Inclusive upper bound, in bytes, of each word length bucket except the last.
_WORD_LENGTHS = (1, 3, 6, 12, 24)
_REPEAT_WIDTHS = (1, 2, 5)
_NUM_FEATURES = len(_BYTE_CLASSES) + len(_WORD_LENGTHS) + 2 * len(_REPEAT_WIDTHS) + 5
# Pseudo-count, in words, that shrinks the noisy features of very short texts towards the mean.
_LEANING_WORDS = 8
# Regularizes the ranker used to estimate the prior; overfitting would bias the prior downwards.
_RANKING_PENALTY = 100
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A piecewise linear model over text features, with the estimated prior of good documents."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float

    def examples(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with hinge terms one standard deviation from each mean."""
        word_counts = np.expm1(features[:, :1])
        z = (
            (features - self.means)
            / self.scales
            * (word_counts / (word_counts + _LEANING_WORDS))
        )
        return np.column_stack(
            [z, np.maximum(z - 1, 0), np.minimum(z + 1, 0), np.ones(len(z))]
        )

    def score(self, column: str = "text") -> Column:
        """Score texts from 0 to 1; higher is better. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            margins = (self.examples(features) * self.weights).sum(axis=1)
            return pa.array(sigmoid(margins) * (features[:, 0] > 0))

        return score_quality(text_bytes(column))


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train a quality model, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    All of ``docs`` are treated as unlabelled and used to estimate the class prior. The weights are
    fitted on at most ``sample_size`` trusted and ``sample_size`` unlabelled documents.

    Null text is treated as empty. Duplicate rows are each counted, and a null id is never trusted.
    If there are no trusted documents, the model is untrained and scores any text with words 0.5.
    """
    docs = docs.select("doc_id", "text")
    trusted = (
        trusted.select("doc_id")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids = broadcast(bounded_sample(trusted, "doc_id", sample_size, seed))
    positives = _sample_features(
        docs.join(sampled_ids, "doc_id", "left_semi"), sample_size
    )
    model = QualityModel(
        np.zeros(_NUM_FEATURES),
        np.ones(_NUM_FEATURES),
        np.zeros(3 * _NUM_FEATURES + 1),
        1.0,
    )
    if not len(positives):
        return model
    ids = docs.select("doc_id").dropna()
    sampled_ids = broadcast(bounded_sample(ids, "doc_id", sample_size, seed))
    unlabelled = _sample_features(
        docs.join(sampled_ids, "doc_id", "left_semi"), sample_size
    )

    model = replace(
        model, means=unlabelled.mean(axis=0), scales=unlabelled.std(axis=0) + 0.01
    )
    positives = model.examples(positives)
    unlabelled = model.examples(unlabelled)
    ranker_weights = fit_logistic(
        positives, unlabelled, model.weights, _RANKING_PENALTY / len(positives)
    )
    prior = _estimate_class_prior(docs, trusted, replace(model, weights=ranker_weights))
    return replace(
        model, weights=fit_non_negative(positives, unlabelled, prior), prior=prior
    )


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unmodified."""
    return docs.filter(model.score() >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per full text of a binary column; column 0 is the log word count."""
    blocks = [
        _extract_block_features(texts[block_slice])
        for block_slice in block_slices(texts)
    ]
    return np.vstack([np.zeros((0, _NUM_FEATURES)), *blocks])


def _extract_block_features(texts: pa.Array) -> np.ndarray:
    data, bounds = byte_view(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    words = split_words(texts)
    length_buckets = np.searchsorted(
        _WORD_LENGTHS, pc.binary_length(words.vocabulary).to_numpy()
    )
    vocab_bytes, word_bounds = byte_view(words.vocabulary)
    vocab_byte_classes = np.frombuffer(
        vocab_bytes.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    has_lowercase = np.minimum.reduceat(vocab_byte_classes, word_bounds[:-1]) == 0
    columns = [
        np.log1p(words.sizes),
        _shares(byte_classes, np.diff(bounds), len(_BYTE_CLASSES) + 1),
        _shares(length_buckets[words.ids], words.sizes, len(_WORD_LENGTHS) + 1),
        _shares(has_lowercase[words.ids], words.sizes, 2)[:, 0],
        _shares(
            run_start_mask(words.ids) | run_start_mask(segment_ids(words.sizes)),
            words.sizes,
            2,
        )[:, 0],
    ]
    for width in _REPEAT_WIDTHS:
        shingles = shingle_counts(words, width)
        max_counts = np.maximum.reduceat(shingles.weights, offsets(shingles.sizes)[:-1])
        num_shingles = np.maximum(words.sizes - width + 1, 1)
        columns += [1 - shingles.sizes / num_shingles, (max_counts - 1) / num_shingles]
    return np.column_stack(columns)


def _shares(class_ids: np.ndarray, sizes: np.ndarray, num_classes: int) -> np.ndarray:
    """Return the relative frequency of each class in consecutive segments of the given sizes."""
    counts = np.bincount(
        segment_ids(sizes) * num_classes + class_ids, minlength=len(sizes) * num_classes
    )
    return counts.reshape(-1, num_classes) / np.maximum(sizes, 1)[:, None]


def _sample_features(docs: DataFrame, max_rows: int) -> np.ndarray:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_column(extract_text_features(texts))

    rows = docs.select("doc_id", extract_features(text_bytes()).alias("features"))
    return column_to_matrix(
        rows.orderBy("doc_id", "features").limit(max_rows).toArrow()["features"]
    )


def _estimate_class_prior(
    docs: DataFrame, trusted: DataFrame, ranker: QualityModel
) -> float:
    binned = docs.select("doc_id", floor(ranker.score() * _SCORE_BINS).alias("bin"))
    counts_by_id = binned.groupBy("doc_id", "bin").count()
    flagged = counts_by_id.join(trusted.withColumn("trusted", lit(1)), "doc_id", "left")
    counts = flagged.groupBy("bin").agg(
        F.sum(col("count") * col("trusted")), F.sum("count")
    )
    _, positive_hist, unlabelled_hist = np.array(sorted(counts.fillna(0).collect())).T
    return estimate_prior(positive_hist, unlabelled_hist)
