"""Repair a warehouse to satisfy its key, referential integrity and length constraints."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from starloom.functions.faults import all_not_null, first_matching_rule
from starloom.functions.names import is_too_long
from starloom.operators.constraints import require_no_violations
from starloom.operators.facts import merge_duplicate_facts
from starloom.operators.joins import join_dimensions, join_lookup, union_all
from starloom.schema import DIMENSIONS, FACT, FACT_KEY, MEASURES, Dimension, Table
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, TableStore

MERGED_IDS = "merged_ids"


def quarantine_table_name(table: Table) -> str:
    """Return the name of the report table for rows that a repair quarantines from ``table``."""
    return f"{table.name}_set_aside"


def repair_warehouse(store: TableStore) -> DataFrame:
    """Repair all five tables atomically and return the facts with their ``merged_rows`` counts.

    Members whose names exceed the length limit are quarantined, followed by orphaned facts.
    Members sharing a fully non-null natural key are merged into the one with the smallest id,
    and then so are facts sharing a fully non-null fact key. ``merged_ids`` maps each merged id to
    its surviving id. No counts are lost, and the repair is idempotent.
    """
    with work_folder(store.spark) as work, store.publish() as draft:
        repair_tasks = (
            partial(_repair_members, draft, dim, work) for dim in DIMENSIONS
        )
        members = dict(zip(DIMENSIONS, run_concurrently(store.spark, *repair_tasks)))
        facts = materialize(_with_surviving_ids(draft[FACT.name], members), work)
        valid_facts = facts.filter(isnull("reason")).select(
            FACT.primary_key, "kept.*", *MEASURES
        )
        merged_facts = materialize(merge_duplicate_facts(valid_facts))

        duplicates = merged_facts.filter("merged_rows > 1")
        surviving_ids = duplicates.select(
            *FACT_KEY, col(FACT.primary_key).alias("kept_id")
        )
        id_mappings = {
            **members,
            FACT: join_lookup(valid_facts, surviving_ids, FACT_KEY),
        }
        run_concurrently(
            store.spark,
            lambda: draft.replace(FACT.name, merged_facts.select(*FACT.columns)),
            lambda: _set_aside(draft, facts, FACT),
            lambda: draft.report(
                MERGED_IDS,
                union_all(map(_merged_ids, id_mappings, id_mappings.values())),
            ),
        )
        require_no_violations(draft)
    return merged_facts


def _repair_members(draft: Transaction, dimension: Dimension, work: str) -> DataFrame:
    """Repair a dimension and return its original rows, each with a ``kept_id`` or a ``reason``."""
    key = dimension.primary_key
    natural_key = dimension.natural_key
    too_long = reduce(
        or_, (is_too_long(col(c)) for c in dimension.text_columns), lit(False)
    )
    members = draft[dimension.name].withColumn("reason", when(too_long, "too_long"))
    is_valid = isnull("reason")
    min_ids = (
        members.filter(is_valid & all_not_null(*natural_key))
        .groupBy(*natural_key)
        .agg(F.min(key).alias("first"))
    )
    surviving_id = when(is_valid, coalesce("first", key))
    annotated = join_lookup(members, min_ids, natural_key, "left").withColumn(
        "kept_id", surviving_id
    )
    annotated = materialize(annotated, work)
    _set_aside(draft, annotated, dimension)
    surviving_members = annotated.filter(col(key) == col("kept_id"))
    draft.replace(dimension.name, surviving_members.select(*dimension.columns))
    return annotated


def _with_surviving_ids(
    facts: DataFrame, members: dict[Dimension, DataFrame]
) -> DataFrame:
    """Add each fact's remapped foreign keys as ``kept``, and a ``reason`` if it is orphaned."""
    id_mappings = {
        dim.name: df.select(dim.primary_key, col("kept_id").alias(dim.name))
        for dim, df in members.items()
    }
    surviving_ids = struct(
        *(col(dim.name).alias(dim.primary_key) for dim in DIMENSIONS)
    )
    orphan_rules = {
        f"unknown_{key}": isnotnull(key) & surviving_ids[key].isNull()
        for key in FACT_KEY
    }
    joined = join_dimensions(facts, id_mappings, how="left")
    return joined.select(
        *FACT.columns,
        surviving_ids.alias("kept"),
        first_matching_rule(orphan_rules).alias("reason"),
    )


def _set_aside(draft: Transaction, judged: DataFrame, table: Table) -> None:
    invalid_rows = judged.filter(isnotnull("reason")).select(*table.columns, "reason")
    draft.report(quarantine_table_name(table), invalid_rows)


def _merged_ids(table: Table, judged: DataFrame) -> DataFrame:
    merged_id = col(table.primary_key)
    return judged.filter(merged_id != col("kept_id")).select(
        lit(table.name).alias("table_name"), merged_id.alias("merged_id"), "kept_id"
    )
