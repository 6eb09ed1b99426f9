"""Copy the whole star schema between a table store and a relational database."""

from __future__ import annotations

from starloom.schema import FACT, FAILURES, STAR, SUCCESSES
from starloom.sources.database import Database
from starloom.sources.store import TableStore

# Maps alternative database column names to their canonical names in the star schema.
COLUMN_ALIASES = {
    "año": "anio",
    "total_conexiones": SUCCESSES,
    "intentos_acceso_plataformas": FAILURES,
}


def export_star(store: TableStore, database: Database) -> None:
    """Export one snapshot of the five tables to the database, preserving their constraints.

    The fact table is cleared first and loaded last to avoid foreign key violations. Existing
    tables keep their own column names, and missing tables are created.
    """
    snapshot = store.snapshot()
    tables = {table.name: snapshot[table.name] for table in STAR}
    database.empty(store.spark, FACT.name)
    for table, df in tables.items():
        db_columns = {
            _canonical_column_name(name): name
            for name in database.columns(store.spark, table) or ()
        }
        database.write(
            df.toDF(*(db_columns.get(name, name) for name in df.columns)), table
        )


def import_star(database: Database, store: TableStore) -> None:
    """Initialize a warehouse from the database's five tables, which must not change mid-import.

    Ids are preserved. Column names match case-insensitively, and narrower integers are widened.
    """
    with store.publish() as txn:
        for table in STAR:
            df = database.read(store.spark, table.name, table.primary_key)
            txn.create(table.name, table.schema)
            txn.append(table.name, df.toDF(*map(_canonical_column_name, df.columns)))


def _canonical_column_name(column: str) -> str:
    return COLUMN_ALIASES.get(column.lower(), column.lower())
