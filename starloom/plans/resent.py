"""Deduplicate runs of log rows that were resent in a later delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    lead,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from starloom.operators.joins import join_lookup
from starloom.operators.numbering import number_rows, bitmap_word_index
from starloom.operators.sizing import limit_task_size
from starloom.schema import LOG, RAW_VALUES
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import TableStore

CLEANED_LOG = "cleaned_log"
RESENT_ROWS = "resent_rows"

# Sliding windows are computed in blocks of this many rows to split a delivery into small tasks.
_SEQ_BLOCK_SIZE = 4096


def drop_resent_rows(store: TableStore, log: DataFrame, min_rows: int = 5) -> DataFrame:
    """Write and return the deduplicated log, saving the resent rows to a separate table.

    A row is resent if it belongs to a window of ``min_rows`` consecutive rows in its delivery whose
    raw values match, row by row, a window in an earlier delivery. Shorter matches and duplicates
    within a single delivery are treated as real retries and kept.

    Candidates are found across the whole log using a short row hash, which has no false negatives.
    Only rows near those matches are shuffled with their full values and verified with SHA-256.
    """
    if min_rows < 1:
        raise ValueError("min_rows must be positive")
    log = log.select(*LOG.columns, _section_key())
    with work_folder(store.spark) as work_dir, store.publish() as txn, limit_task_size(
        log
    ):
        sections = materialize(
            _find_candidate_sections(log, min_rows, work_dir), work_dir
        )
        candidates = materialize(_rows_with_positions(log, sections), work_dir)
        window_hashes = _hash_row_windows(
            candidates, _serialize_raw_values(), min_rows, _sha256
        )
        resent_windows = _find_cross_delivery_duplicates(
            window_hashes, work_dir
        ).filter("entrega > first_sent")
        resent_positions = materialize(
            _covered_positions(resent_windows, min_rows).distinct(), work_dir
        )

        retained_rows = candidates.join(resent_positions, "place", "left_anti").drop(
            "place"
        )
        cleaned = join_lookup(log, sections, ["section"], "left_anti").unionByName(
            retained_rows
        )
        resent_rows = candidates.join(resent_positions, "place", "left_semi")
        run_concurrently(
            store.spark,
            lambda: txn.replace(CLEANED_LOG, cleaned.select(*LOG.columns)),
            lambda: txn.replace(RESENT_ROWS, resent_rows.select(*LOG.columns)),
        )
    return txn[CLEANED_LOG]


def _section_key() -> Column:
    """Build a key that buckets rows by delivery and ``seq`` range."""
    return struct("entrega", bitmap_word_index("seq")).alias("section")


def _row_hash() -> Column:
    return xxhash64(*RAW_VALUES)


def _find_candidate_sections(
    log: DataFrame, window_size: int, work_dir: str
) -> DataFrame:
    """Return a superset of the sections that overlap a window found in multiple deliveries.

    ``first_place`` is the position of each section's first row in the whole log.
    """
    hashes = log.select("entrega", "seq", _row_hash().alias("hash"))
    numbered = number_rows(hashes, "place", order_by=hashes.columns, work=work_dir)
    matches = _find_cross_delivery_duplicates(
        _hash_row_windows(numbered, col("hash"), window_size, xxhash64), work_dir
    )
    word_indexes = materialize(
        _covered_positions(matches, window_size)
        .select(bitmap_word_index("place"))
        .distinct(),
        work_dir,
    )
    positions = numbered.select(_section_key(), "place", bitmap_word_index("place"))
    matched_sections = (
        positions.join(word_indexes, "word", "left_semi").select("section").distinct()
    )
    section_rows = positions.join(
        materialize(matched_sections, work_dir), "section", "left_semi"
    )
    return section_rows.groupBy("section").agg(F.min("place").alias("first_place"))


def _rows_with_positions(log: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the rows of the given sections, with their position in the whole log as ``place``."""
    offset = (
        row_number().over(Window.partitionBy("section").orderBy("seq", _row_hash())) - 1
    )
    section_rows = join_lookup(log, sections, ["section"])
    return section_rows.select(
        *log.columns, (col("first_place") + offset).alias("place")
    )


def _hash_row_windows(
    df: DataFrame, value: Column, window_size: int, hash_fn: Callable[..., Column]
) -> DataFrame:
    """Hash the ``window_size`` consecutive rows starting at each ``place`` within a delivery."""
    position = col("place")
    row_block = floor(position / _SEQ_BLOCK_SIZE)
    # Replicate each row to any earlier block in which a window containing it could start.
    block = explode(
        sequence(floor((position - window_size + 1) / _SEQ_BLOCK_SIZE), row_block)
    ).alias("block")
    window_spec = Window.partitionBy("block", "entrega").orderBy("place")
    values = (lead("value", offset).over(window_spec) for offset in range(window_size))
    is_contiguous = (
        lead("place", window_size - 1).over(window_spec) == position + window_size - 1
    )
    return (
        df.select("entrega", "place", value.alias("value"), block)
        .withColumns({"digest": hash_fn(*values), "unbroken": is_contiguous})
        .filter((col("block") == row_block) & col("unbroken"))
        .select("entrega", "place", "digest")
    )


def _serialize_raw_values() -> Column:
    """Serialize a row's raw values into one string, using length prefixes to avoid collisions."""
    texts = [col(name).cast("string") for name in RAW_VALUES]
    length_prefixed = (concat(octet_length(text), lit(":"), text) for text in texts)
    return concat(*(coalesce(text, lit("-")) for text in length_prefixed))


def _sha256(*texts: Column) -> Column:
    return unhex(sha2(concat(*texts), 256))


def _find_cross_delivery_duplicates(
    window_hashes: DataFrame, work_dir: str
) -> DataFrame:
    """Return windows whose digest occurs in multiple deliveries, with its ``first_sent`` date."""
    window_hashes = materialize(window_hashes, work_dir)
    date_ranges = window_hashes.groupBy("digest").agg(
        F.min("entrega").alias("first_sent"), F.max("entrega").alias("last_sent")
    )
    duplicate_digests = materialize(
        date_ranges.filter("first_sent < last_sent"), work_dir
    )
    return join_lookup(window_hashes, duplicate_digests, ["digest"])


def _covered_positions(windows: DataFrame, window_size: int) -> DataFrame:
    positions = explode(sequence("place", col("place") + window_size - 1))
    return windows.select(positions.alias("place"))
