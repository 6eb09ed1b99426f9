"""The staging extract: counts per grain with their fact keys, as CSV for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.attempts import count_outcomes
from starloom.operators.batches import creates_fact
from starloom.operators.dimensions import resolve_grain_keys
from starloom.schema import EXTRACT_COLUMNS
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import Tables

EXTRACT = "staging_extract"


def write_extract(txn: Transaction, df: DataFrame) -> DataFrame:
    """Overwrite the extract with the matching columns of ``df`` and read it back with its types."""
    columns = [name for name in EXTRACT_COLUMNS if name in df.columns]
    txn.replace(EXTRACT, df.select(*columns), file_format="csv")
    return txn[EXTRACT]


def resolved_counts(log: DataFrame, tables: Tables) -> DataFrame:
    """Build the extract rows for a log. Unknown dimension members get null ids."""
    return resolve_grain_keys(count_outcomes(log).filter(creates_fact()), tables)


def export_extract(store: TableStore, log: DataFrame) -> DataFrame:
    """Publish a log's extract without loading it into the warehouse."""
    with store.publish() as txn:
        return write_extract(txn, resolved_counts(log, txn))
