"""Initialize the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from starloom.schema import STAR, Table
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import TableFolder


def create_star_schema(store: TableStore) -> None:
    """Create the five empty tables with their schemas. Fails if any of them already exists."""
    with store.publish() as txn:
        for table in STAR:
            txn.create(table.name, table.schema)


def adopt_tables(
    store: TableStore, source: TableFolder, tables: Sequence[Table] = STAR
) -> None:
    """Register existing Parquet tables in the store without copying or modifying their files.

    The store reads the files in place, so they must remain until the table is replaced or compacted.
    """
    with store.publish() as txn:
        for table in tables:
            txn.create(table.name, table.schema, source.path(table.name))


def reset_star_schema(txn: Transaction) -> None:
    """Drop and recreate the five tables in a transaction. Earlier versions are unaffected."""
    for table in STAR:
        txn.forget(table.name)
        txn.create(table.name, table.schema)
