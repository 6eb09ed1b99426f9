"""Merge changes into the fact table.

A *change* is one row per non-null fact key. It applies to every stored fact with that key, and
a stored key that contains a null never matches. Facts are never deleted and keep their ids.

Upserts take their changes from ``with_spare_ids``. Those are materialized, so Spark knows their
size: small change sets are broadcast, which avoids shuffling the facts, and large ones use a
single full outer join, or a salted join if the fact keys are skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, nvl2, struct, when

from starloom.functions.faults import all_not_null
from starloom.functions.measures import sums, total
from starloom.operators.batches import FAILURES_IF_NEW
from starloom.operators.joins import (
    fits_broadcast,
    join_dimensions,
    join_lookup,
    salts_needed,
    exclude_stored_keys,
)
from starloom.operators.numbering import SEQUENCE, NumberedRows, number_sequences
from starloom.schema import FACT, FACT_KEY, FAILURES, GRAIN, MEASURES, SUCCESSES
from starloom.sources.tables import Tables

_KEY = list(FACT_KEY)

# Computes a measure's new value from its stored and incoming values.
_Combine = Callable[[Column, Column], Column]


def filter_unresolved(staged: DataFrame) -> DataFrame:
    """Return the staged rows with a null foreign key, which cannot be merged."""
    return staged.filter(~all_not_null(*_KEY))


def latest_per_key(staged: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest staged row for each non-null key, including its ``order_by`` columns."""
    latest = F.max(struct(*order_by, *MEASURES)).alias("latest")
    return (
        staged.filter(all_not_null(*_KEY))
        .groupBy(*_KEY)
        .agg(latest)
        .select(*_KEY, "latest.*")
    )


def total_per_key(staged: DataFrame, measure: str) -> DataFrame:
    """Sum one measure over the staged rows for each non-null key."""
    return (
        staged.filter(all_not_null(*_KEY))
        .groupBy(*_KEY)
        .agg(total(measure).alias(measure))
    )


def prefilter_by_changed_keys(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter stored rows to the changed keys if those can be broadcast; otherwise keep all rows."""
    return (
        stored.join(changes, _KEY, "left_semi") if fits_broadcast(changes) else stored
    )


def unmatched_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes whose key is not in the fact table."""
    return exclude_stored_keys(changes, prefilter_by_changed_keys(facts, changes), _KEY)


def with_spare_ids(
    changes: DataFrame, last_id: int, work: str | None = None
) -> NumberedRows:
    """Reserve a surrogate key above ``last_id`` for each change, to be used if it is inserted.

    Matched changes leave gaps in the ids, as with a database sequence.
    """
    key = FACT.primary_key
    with_sequence = changes.withColumn(SEQUENCE, lit(key))
    return number_sequences(with_sequence, {key: last_id}, work=work)[key]


def add_to_matched(
    facts: DataFrame, changes: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Add each change to its matching facts and return all facts. A stored null stays null."""
    return _update(facts, changes, measures, add)


def upsert_overwrite(
    facts: DataFrame, changes: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Overwrite both measures for existing keys, even with nulls, and insert new keys.

    Returns the whole table, or only the updated and inserted facts if ``changed_only`` is set.
    """
    return _upsert(
        facts, changes, lambda _, change: change, FAILURES, lit(True), changed_only
    )


def upsert_additive(
    facts: DataFrame, changes: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Increment both measures for existing keys, and insert new keys.

    A new fact takes its failure count from ``FAILURES_IF_NEW``, and is skipped if that is null.
    """
    return _upsert(
        facts, changes, add, FAILURES_IF_NEW, isnotnull(FAILURES_IF_NEW), changed_only
    )


def merge_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Sum facts that share a key, keeping the smallest id. Keys with a null are not merged."""
    null_key_group = when(~all_not_null(*FACT_KEY), col(FACT.primary_key))
    merged = facts.groupBy(*FACT_KEY, null_key_group).agg(
        F.min(FACT.primary_key).alias(FACT.primary_key),
        *sums(*MEASURES),
        count("*").alias("merged_rows"),
    )
    return merged.select(*FACT.columns, "merged_rows")


def stored_id(key: str, last_id: int) -> Column:
    """Return the id for rows up to the ``last_id`` high-water mark, and null for newer rows."""
    return when(col(key) <= last_id, col(key)).alias("stored_id")


def facts_by_name(tables: Tables, last_id: int) -> DataFrame:
    """Return every fact with its ``stored_id`` and dimension attributes, null where unmatched."""
    denormalized = join_dimensions(tables[FACT.name], tables, how="left")
    return denormalized.select(
        stored_id(FACT.primary_key, last_id), *GRAIN, SUCCESSES, FAILURES
    )


def _upsert(
    facts: DataFrame,
    changes: DataFrame,
    combine: _Combine,
    initial_failures: str,
    insertable: Column,
    changed_only: bool,
) -> DataFrame:
    """Update matched facts using ``combine``, and insert unmatched changes where ``insertable``."""
    if not changed_only and (
        fits_broadcast(changes) or salts_needed(facts, _KEY) is not None
    ):
        # A full outer join can neither broadcast the changes nor salt a hot key.
        unmatched = unmatched_changes(facts, changes.filter(insertable))
        inserted = unmatched.withColumn(FAILURES, col(initial_failures)).select(
            *FACT.columns
        )
        return _update(facts, changes, MEASURES, combine).unionByName(inserted)

    # Compute both the updates and the inserts in a single scan of the facts.
    key = FACT.primary_key
    stored = col("stored")
    change = col("change")
    new_fact = struct(key, SUCCESSES, col(initial_failures).alias(FAILURES))
    source = changes.select(
        *_KEY,
        struct(*MEASURES).alias("change"),
        when(insertable, new_fact).alias("new"),
    )
    target = facts.select(*_KEY, struct(key, *MEASURES).alias("stored"))
    if changed_only:
        joined = source.join(prefilter_by_changed_keys(target, changes), _KEY, "left")
    else:
        joined = source.join(target, _KEY, "full")
    combined = (combine(stored[name], change[name]).alias(name) for name in MEASURES)
    updated = when(change.isNull(), stored).otherwise(
        struct(stored[key].alias(key), *combined)
    )
    merged = joined.select(*_KEY, nvl2(stored, updated, "new").alias("fact"))
    return (
        merged.filter(isnotnull("fact")).select(*_KEY, "fact.*").select(*FACT.columns)
    )


def _update(
    facts: DataFrame, changes: DataFrame, measures: Sequence[str], combine: _Combine
) -> DataFrame:
    # Measures are nullable on both sides, so wrap them in a struct to detect a match.
    source = changes.select(*_KEY, struct(*measures).alias("_change"))
    change = col("_change")
    updated = {
        name: when(change.isNull(), col(name)).otherwise(
            combine(col(name), change[name])
        )
        for name in measures
    }
    return (
        join_lookup(facts, source, _KEY, "left")
        .withColumns(updated)
        .select(*facts.columns)
    )
