"""Rank rows by total. Ties share a rank and leave a gap, and null totals rank first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, rank


def rank_by_total(totals: DataFrame, total_col: str, rank_col: str) -> DataFrame:
    """Add a rank column ordered by ``total_col`` descending.

    The window moves all rows into a single partition, so use this only for inputs known to be
    small, such as one row per quarter. Use ``top_k`` for anything else.
    """
    window = Window.orderBy(desc_nulls_first(total_col))
    return totals.withColumn(rank_col, rank().over(window).cast("long"))


def top_k(
    totals: DataFrame, total_col: str, name_col: str, rank_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows in rank order, breaking ties by ascending ``name_col``.

    Each task keeps its local top ``k`` and only those rows are ranked. The ranks are still exact,
    because any row that outranks a selected row is also selected.
    """
    top_rows = totals.orderBy(
        desc_nulls_first(total_col), asc_nulls_last(name_col)
    ).limit(k)
    return rank_by_total(top_rows, total_col, rank_col).orderBy(
        rank_col, asc_nulls_last(name_col)
    )
