"""Tests for global row numbering, range bucketing and position lookups."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from starloom.errors import IntegrityError
from starloom.operators.numbering import (
    build_position_index,
    number_rows,
    with_position,
    with_range_bucket,
    bitmap_word_agg,
    bitmap_word_index,
)
from starloom.session import settings
from tests.support import assert_rows, make_df, collect_rows

_random = Random(3)
VALUES = sorted(
    {
        -(2**63),
        2**63 - 1,
        *range(-200, 200),
        *(_random.getrandbits(62) for _ in range(600)),
    }
)


@pytest.fixture
def values(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_df(spark, list(zip(VALUES)), "value bigint").repartition(5)


def test_row_numbers_are_consecutive_and_follow_sort_order(values):
    numbered_df = number_rows(values, "id", after=2**40, order_by=["value"])
    assert_rows(numbered_df.select("id", "value"), enumerate(VALUES, 2**40 + 1))


def test_duplicate_rows_get_unique_row_numbers(values):
    numbered_df = number_rows(values.selectExpr("'same' AS text"), "id")
    assert_rows(numbered_df, [("same", number + 1) for number in range(len(VALUES))])


def test_id_overflow_raises_integrity_error(values):
    with pytest.raises(IntegrityError):
        number_rows(values, "id", after=2**63 - 10)


def test_range_buckets_are_ordered_and_balanced_despite_value_gaps(values):
    buckets = [
        bucket
        for _, bucket in sorted(
            collect_rows(with_range_bucket(values, "value", "part"))
        )
    ]
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) <= 1.5 * len(VALUES) / 8


def test_positions_match_sorted_order(values):
    index = build_position_index(
        values.groupBy(bitmap_word_index("value")).agg(bitmap_word_agg("value"))
    )
    positions_df = with_position(values, "value", index, "position")
    assert_rows(positions_df.select("position", "value"), enumerate(VALUES, 1))
