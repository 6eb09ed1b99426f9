"""Sparse MLlib vectors over any number of names, without collecting the names."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, sort_array, struct, to_json, transform
from pyspark.sql.types import StructField, StructType

from starloom.operators.numbering import number_rows


def index_categories(rows: DataFrame, name: str, work: str | None = None) -> DataFrame:
    """Each distinct non-null value of a column with its ``index`` in sorted order, from 0."""
    return number_rows(rows.select(name).dropna().distinct(), "index", -1, [name], work)


def sparse_vector(size: int, entries: Column) -> Column:
    """A vector from an array of structs of ``index`` and ``value``."""
    entries = sort_array(entries)
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["index"],
        "values": entries["value"],
    }
    stored = struct(*(lit(value).alias(name) for name, value in fields.items()))
    # No cast leads from a struct to a vector, but the JSON parser knows how vectors are stored.
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(stored.alias("vector"))), schema)["vector"]


def indicator_vector(size: int, indexes: Column) -> Column:
    """A vector that is 1 at each of an array of distinct indexes."""
    ones = transform(
        indexes, lambda at: struct(at.alias("index"), lit(1.0).alias("value"))
    )
    return sparse_vector(size, ones)
