"""Detect files resent under a different name, which an additive load would double-count."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from starloom.functions.csv_fields import is_blank
from starloom.functions.measures import total
from starloom.operators.joins import join_lookup, union_all
from starloom.sources.scratch import materialize, work_folder

_FINGERPRINT = ("n_lines", "hash_sum")


def find_replayed_files(
    lines: DataFrame, line_hash: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Map each file to its ``original``: the smallest file name with the same non-blank lines.

    Line order is ignored. Files are fingerprinted by line count and the sum of their line hashes,
    which avoids shuffling the lines. Only files that share a fingerprint are compared line by
    line, each against the first file in its group. Mismatches are hash collisions and are
    regrouped among themselves, so the result is exact for any ``line_hash``.
    """
    is_non_blank = ~is_blank(col("linea"))
    hashes = when(is_non_blank, line_hash(col("linea")).cast("decimal(28, 0)"))
    fingerprints = lines.groupBy("archivo").agg(
        count_if(is_non_blank).alias("n_lines"), total(hashes).alias("hash_sum")
    )
    with work_folder(lines.sparkSession) as work_dir:
        pending, resolved = materialize(fingerprints, work_dir), []
        while True:
            originals = pending.groupBy(*_FINGERPRINT).agg(
                F.min("archivo").alias("original")
            )
            candidates = materialize(
                join_lookup(pending, originals, _FINGERPRINT), work_dir
            )
            mismatched = _find_mismatched_files(lines.filter(is_non_blank), candidates)
            pending = materialize(
                pending.join(mismatched, "archivo", "left_semi"), work_dir
            )
            resolved.append(candidates.join(pending, "archivo", "left_anti"))
            if pending.isEmpty():
                break
        is_replay = (col("archivo") != col("original")).alias("is_replay")
        return materialize(
            union_all(resolved).select("archivo", "n_lines", "original", is_replay)
        )


def _find_mismatched_files(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the files whose line frequencies differ from those of their candidate original.

    Both files have the same line count, so an anti join in one direction is enough.
    """
    copies = candidates.filter(col("archivo") != col("original")).select(
        "archivo", "original"
    )
    copy_groups = join_lookup(lines, copies, ["archivo"]).groupBy(
        "archivo", "original", "linea"
    )
    renamed = lines.withColumnRenamed("archivo", "original")
    original_lines = join_lookup(
        renamed, copies.select("original"), ["original"], "left_semi"
    )
    expected = original_lines.groupBy("original", "linea").count()
    unmatched = copy_groups.count().join(
        expected, ["original", "linea", "count"], "left_anti"
    )
    return unmatched.select("archivo").distinct()
