"""Detect new dimension members and look up the surrogate keys of existing ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import DataType, NumericType

from starloom.functions.faults import all_not_null, first_matching_rule
from starloom.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_lookups,
    union_all,
    exclude_stored_keys,
)
from starloom.operators.numbering import SEQUENCE
from starloom.schema import DIMENSIONS, FACT, FACT_KEY, PLACE, Dimension
from starloom.sources.tables import Tables


def sightings(attempts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each combination of dimension values in normalized attempts with its first ``seq``.

    This is a hash aggregation, so the log is reduced before any sort or shuffle.
    """
    return attempts.groupBy(*dimension.values).agg(F.min("seq").alias("seq"))


def unseen_members(
    candidates: DataFrame,
    stored: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return one row per natural key in ``candidates`` that has no nulls and is not yet stored.

    The attributes and ``order_by`` columns come from the key's first row, including any nulls.
    """
    return find_unseen_in_dimensions(
        {dimension: candidates}, {dimension.name: stored}, order_by
    ).drop(SEQUENCE)


def find_unseen_in_dimensions(
    candidates: Mapping[Dimension, DataFrame], stored: Tables, order_by: Sequence[str]
) -> DataFrame:
    """Find ``unseen_members`` for several dimensions in one pass, for ``number_sequences``."""
    dimension_dfs = []
    for dimension, rows in candidates.items():
        key = dimension.natural_key
        stored_keys = stored[dimension.name].select(*key, lit(True).alias("known"))
        combined = union_all([rows, stored_keys]).filter(all_not_null(*key))
        dimension_dfs.append(combined.withColumn(SEQUENCE, lit(dimension.primary_key)))
    keys = [
        SEQUENCE,
        *(name for dimension in candidates for name in dimension.natural_key),
    ]
    attributes = [name for dimension in candidates for name in dimension.attributes]
    first_row = F.min(struct(*order_by, *attributes)).alias("first")
    members = (
        union_all(dimension_dfs)
        .groupBy(*keys)
        .agg(first_row, count("known").alias("known"))
    )
    return members.filter("known = 0").select(*keys, "first.*")


def member_ids(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the smallest id per grain value, so duplicate members cannot cause join fan-out."""
    key = dimension.primary_key
    if fits_broadcast(members):
        members = members.coalesce(1)  # Avoid a shuffle for small dimensions.
    return members.groupBy(*dimension.grain_columns).agg(F.min(key).alias(key))


def resolve_keys(
    rows: DataFrame, tables: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add surrogate keys by joining each dimension on its grain columns; null if unmatched."""
    lookups = [
        (member_ids(tables[dim.name], dim), dim.grain_columns) for dim in dimensions
    ]
    return join_lookups(rows, lookups, "left")


def resolve_grain_keys(grains: DataFrame, tables: Tables) -> DataFrame:
    """Like ``resolve_keys``, but for input with one row per grain.

    Place keys are not skewed at this grain, so the only large dimension needs no salting.
    """
    with_place_ids = grains.join(
        member_ids(tables[PLACE.name], PLACE), list(PLACE.grain_columns), "left"
    )
    return resolve_keys(
        with_place_ids, tables, [dim for dim in DIMENSIONS if dim is not PLACE]
    )


def stored_operating_systems(devices: DataFrame) -> DataFrame:
    """Return the smallest member id for each device name, with that member's operating system."""
    return devices.groupBy("tipo_dispositivo").agg(
        F.min("id_dispositivo").alias("id_dispositivo"),
        min_by("sistema_operativo", "id_dispositivo").alias("stored_os"),
    )


def get_max_id(rows: DataFrame, key: str) -> int:
    """Return the maximum id, floored at 0, so that any higher id is unused and positive."""
    return _collect_max_ids(rows.select(key))[key]


def get_max_ids(
    tables: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, int]:
    """Compute ``get_max_id`` for the primary keys of the fact table and ``dimensions`` in one job.

    Orphaned foreign keys in the fact table are included. Otherwise a new member could reuse a
    missing member's id and be linked to its facts.
    """
    fact_ids = tables[FACT.name].select(FACT.primary_key, *FACT_KEY)
    dimension_ids = [
        tables[dimension.name].select(dimension.primary_key) for dimension in dimensions
    ]
    return _collect_max_ids(union_all([fact_ids, *dimension_ids]))


def _collect_max_ids(ids: DataFrame) -> dict[str, int]:
    max_exprs = [greatest(F.max(name), lit(0)).alias(name) for name in ids.columns]
    return ids.agg(*max_exprs).first().asDict()


def except_rows(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of ``offered`` that have no nulls and are not in ``stored``."""
    non_null_rows = offered.filter(all_not_null(*offered.columns))
    return exclude_stored_keys(non_null_rows.distinct(), stored, offered.columns)


def except_cells(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``offered`` with no nulls and no value found in any ``stored`` column.

    Numbers are compared with numbers and text with text, so 1 does not match "1". Rows in
    ``offered`` are not compared with each other, so duplicates are preserved.
    """
    lookups = []
    for column in offered.schema:
        type_family = _type_family(column.dataType)
        comparable_columns = [
            field.name
            for field in stored.schema
            if _type_family(field.dataType) == type_family
        ]
        if comparable_columns:
            stored_values = stored.select(
                explode(array(*comparable_columns)).alias(column.name)
            )
            lookups.append((stored_values.distinct(), [column.name]))
    non_null_rows = offered.filter(all_not_null(*offered.columns))
    return join_lookups(non_null_rows, lookups, "left_anti").select(*offered.columns)


def _type_family(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.simpleString()


def validate_new_keys(offered: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``offered`` whose key is not in ``stored``, with any rejection ``reason``.

    Rows with a null key and all rows sharing a duplicate key would violate the primary key
    constraint. The remaining rows have a null reason and can be inserted.
    """
    new_rows = join_lookup(offered, stored.select(key), [key], "left_anti")
    duplicate_keys = (
        offered.groupBy(key).agg(count("*").alias("_offers")).filter("_offers > 1")
    )
    rules = {"null_key": isnull(key), "repeated_key": isnotnull("_offers")}
    return join_lookup(new_rows, duplicate_keys, [key], "left").select(
        *offered.columns, first_matching_rule(rules).alias("reason")
    )
