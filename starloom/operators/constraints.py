"""Uniqueness, foreign key and length constraints as queries that return the violating rows.

Parquet enforces none of them, so they are checked before a load is published and can be audited
at any time. The queries return no rows for valid tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from starloom.errors import IntegrityError
from starloom.functions.faults import all_not_null
from starloom.functions.names import is_too_long
from starloom.operators.joins import join_lookup, union_all
from starloom.operators.sizing import limit_task_size
from starloom.schema import DIMENSIONS, FACT, FACT_KEY, STAR, Table
from starloom.sources.tables import Tables

_VIOLATION_KINDS = (
    "primary key",
    "natural key",
    "length",
    "null reference",
    "unknown reference",
)
# Generic columns that can represent any key in the star schema.
_NUMERIC_KEY_COLUMNS = tuple(f"number_{index}" for index in range(len(FACT_KEY)))
_TEXT_KEY_COLUMNS = ("text_0", "text_1")
# A fact adds one aggregation group for its id, one for its natural key and often one for its place.
_GROUPS_PER_ROW = 3


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicate natural key, ignoring keys that contain nulls."""
    key = table.natural_key
    return _summarize_key_groups(df.filter(all_not_null(*key)), table, key).filter(
        F.col("n_rows") > 1
    )


def find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicate primary key, and one with a null ``key_value`` for null keys."""
    groups = _summarize_key_groups(df, table, [table.primary_key])
    return groups.filter((F.col("n_rows") > 1) | isnull("key_value"))


def find_missing_members(
    df: DataFrame, tables: Tables, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns once per non-null foreign key with no dimension member."""
    results = []
    for dimension in DIMENSIONS:
        key = dimension.primary_key
        members = tables[dimension.name].select(key)
        orphans = join_lookup(df.filter(isnotnull(key)), members, [key], "left_anti")
        results.append(
            orphans.select(
                *keep, lit(key).alias("column_name"), F.col(key).alias("missing_id")
            )
        )
    return union_all(results)


def find_foreign_key_violations(
    df: DataFrame, table: Table, tables: Tables
) -> DataFrame:
    """Return ``find_missing_members`` results with the table name and each row's primary key."""
    return find_missing_members(df, tables, [table.primary_key]).select(
        lit(table.name).alias("table_name"),
        F.col(table.primary_key).alias("row_id"),
        "column_name",
        "missing_id",
    )


def unused_members(tables: Tables) -> DataFrame:
    """Return dimension members that no fact references. They are valid but could be removed."""
    results = []
    for dimension in DIMENSIONS:
        key = dimension.primary_key
        referenced_ids = tables[FACT.name].select(key).distinct()
        unused = tables[dimension.name].join(referenced_ids, key, "left_anti")
        results.append(
            unused.select(
                lit(dimension.name).alias("table_name"), F.col(key).alias("member_id")
            )
        )
    return union_all(results)


def find_length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per text value that exceeds the warehouse's length limit."""
    unpivoted = df.unpivot(
        table.primary_key, list(table.text_columns), "column_name", "value"
    )
    return unpivoted.filter(is_too_long(F.col("value"))).select(
        lit(table.name).alias("table_name"),
        F.col(table.primary_key).alias("row_id"),
        "column_name",
        length("value").alias("n_chars"),
    )


def require_no_new_violations(
    star: Tables, last_ids: Mapping[str, int], tables: Sequence[Table] = STAR
) -> None:
    """Raise ``IntegrityError`` if a row in ``tables`` with an id above ``last_ids`` is invalid.

    Violations among existing rows are ignored, so they never block a new load. A new fact must
    also have all four foreign keys, each referencing a dimension member in ``star``.
    """
    new_row_filters = {table: lit(False) for table in DIMENSIONS}
    for table in tables:
        key = table.primary_key
        new_row_filters[table] = isnull(key) | (F.col(key) > last_ids[key])
    table_dfs = {table: star[table.name] for table in new_row_filters}
    entries = union_all(
        _build_constraint_entries(table_dfs[t], t, is_new, t in tables)
        for t, is_new in new_row_filters.items()
    )
    _raise_on_violations(entries, table_dfs.values())


def require_no_violations(star: Tables) -> None:
    """Raise ``IntegrityError`` on any violation in ``star``. Null foreign keys are allowed."""
    table_dfs = {table: star[table.name] for table in STAR}
    entries = union_all(
        _build_constraint_entries(table_dfs[table], table, lit(True), True)
        for table in STAR
    )
    _raise_on_violations(
        entries.filter(F.col("kind") != _VIOLATION_KINDS.index("null reference")),
        table_dfs.values(),
    )


def _build_constraint_entries(
    df: DataFrame, table: Table, should_validate: Column, with_natural_key: bool
) -> DataFrame:
    """Explode rows into key entries so that one scan and one aggregation check all constraints.

    Rows emit their own primary and natural keys with ``holds`` set to true. Facts that match
    ``should_validate`` also emit their foreign keys with ``holds`` set to false, each requiring a
    matching primary key entry. Row-level violations are emitted as references that never match.
    """

    def build_entry(
        key_table: Table,
        kind: str,
        owns_key: bool,
        key: Sequence[str],
        condition: Column,
    ) -> Column:
        numeric_columns = [name for name in key if name not in key_table.text_columns]
        text_columns = [name for name in key if name in key_table.text_columns]
        fields = [
            f"{STAR.index(key_table)} AS table, {_VIOLATION_KINDS.index(kind)} AS kind, {owns_key} AS holds, judged",
            *(
                f"bigint({col or 'NULL'}) AS {name}"
                for name, col in zip_longest(_NUMERIC_KEY_COLUMNS, numeric_columns)
            ),
            *(
                f"string({col or 'NULL'}) AS {name}"
                for name, col in zip_longest(_TEXT_KEY_COLUMNS, text_columns)
            ),
        ]
        return when(condition, expr(f"struct({', '.join(fields)})"))

    primary_key = [table.primary_key]
    natural_key = table.natural_key
    # No table references facts, so the ids of existing facts can be skipped.
    entries = [
        build_entry(
            table,
            "primary key",
            True,
            primary_key,
            should_validate | lit(table is not FACT),
        )
    ]
    if with_natural_key:
        entries.append(
            build_entry(
                table, "natural key", True, natural_key, all_not_null(*natural_key)
            )
        )
    for column in table.text_columns:
        entries.append(
            build_entry(
                table,
                "length",
                False,
                primary_key,
                should_validate & is_too_long(F.col(column)),
            )
        )
    if table is FACT:
        entries.append(
            build_entry(
                table,
                "null reference",
                False,
                primary_key,
                should_validate & ~all_not_null(*natural_key),
            )
        )
        for dimension in DIMENSIONS:
            check_reference = should_validate & isnotnull(dimension.primary_key)
            entries.append(
                build_entry(
                    dimension,
                    "primary key",
                    False,
                    [dimension.primary_key],
                    check_reference,
                )
            )
    exploded = df.withColumn("judged", should_validate).select(inline(array(*entries)))
    return exploded.filter(isnotnull("kind"))


def _raise_on_violations(entries: DataFrame, sources: Iterable[DataFrame]) -> None:
    key_counts = entries.groupBy(
        "table", "kind", *_NUMERIC_KEY_COLUMNS, *_TEXT_KEY_COLUMNS
    ).agg(count_if("holds").alias("holders"), bool_or("judged").alias("judged"))
    is_primary_key = F.col("kind") == _VIOLATION_KINDS.index("primary key")
    is_violation = F.col("judged") & (
        (F.col("holders") != 1) | (is_primary_key & isnull(_NUMERIC_KEY_COLUMNS[0]))
    )
    is_orphan = is_primary_key & (F.col("holders") == 0)
    table = when(is_orphan, STAR.index(FACT)).otherwise(F.col("table"))
    kind = when(is_orphan, _VIOLATION_KINDS.index("unknown reference")).otherwise(
        F.col("kind")
    )
    with limit_task_size(*sources, weight=_GROUPS_PER_ROW):
        violations = sorted(
            key_counts.filter(is_violation).groupBy(table, kind).count().collect()
        )
    if violations:
        details = ", ".join(
            f"{STAR[t].name} ({_VIOLATION_KINDS[k]}: {count})"
            for t, k, count in violations
        )
        raise IntegrityError(f"the new version would break constraints of {details}")


def _summarize_key_groups(df: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    groups = df.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.min(table.primary_key).alias("first_id"),
        F.max(table.primary_key).alias("last_id"),
    )
    key_string = concat_ws("|", *(F.col(name).cast("string") for name in key))
    return groups.select(
        lit(table.name).alias("table_name"),
        when(all_not_null(*key), key_string).alias("key_value"),
        "n_rows",
        "first_id",
        "last_id",
    )
