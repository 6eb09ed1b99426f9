"""Validation helpers for selecting embeddings that can be compared."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, size, struct


def is_finite(column: str = "embedding") -> Column:
    """Check that a vector is non-empty and has no null, infinite or NaN components."""
    all_finite = forall(
        column, lambda x: coalesce(F.abs(x.cast("double")) < inf, lit(False))
    )
    return coalesce(all_finite & (size(column) > 0), lit(False))


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common ``embedding`` length (the largest on ties), or 0 for empty input."""
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
