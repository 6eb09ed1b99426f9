"""Idempotent, append-only updates to one dimension table at a time."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starloom.operators.attempts import normalize
from starloom.operators.dimensions import (
    except_cells,
    except_rows,
    get_max_id,
    validate_new_keys,
    sightings,
    unseen_members,
)
from starloom.operators.numbering import number_rows
from starloom.schema import FACT, FACT_KEY, Dimension
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Snapshot, TableStore

Match = Literal["cell", "row"]

_NEW_ROWS = {"cell": except_cells, "row": except_rows}


@dataclass(frozen=True)
class DimensionUpdate:
    """The full ``table`` after an update, and the rows that the update ``added``."""

    table: DataFrame
    added: DataFrame


def rejected_rows_table(table: str) -> str:
    """Return the name of the report table for rows that ``update_dimension_by_key`` rejects."""
    return f"{table}_refused"


def extend_from_log(
    store: TableStore, dimension: Dimension, log: DataFrame
) -> DimensionUpdate:
    """Append a log's new members to one dimension. ``added`` includes each one's first ``seq``."""
    key = dimension.primary_key
    with store.publish() as txn:
        stored = txn[dimension.name]
        new_members = unseen_members(
            sightings(normalize(log), dimension), stored, dimension
        )
        added = number_rows(
            new_members, key, _last_id(txn, dimension.name, key), order_by=["seq"]
        )
        txn.append(dimension.name, added.drop("seq"))
    return DimensionUpdate(txn[dimension.name], added)


def update_dimension(
    store: TableStore,
    table: str,
    incoming: DataFrame,
    key: str = "id",
    match: Match = "cell",
) -> DimensionUpdate:
    """Append the new rows in ``incoming`` to any table, generating surrogate keys for them.

    With ``match="cell"`` a row is new only if none of its values appears anywhere in the table.
    With ``match="row"`` it is new if no stored row equals it, and new rows are deduplicated. Rows
    that contain a null are never added, and incoming keys are ignored.
    """
    with work_folder(store.spark) as work, store.publish() as txn:
        stored = txn[table]
        new_rows = _NEW_ROWS[match](incoming.drop(key), stored.drop(key))
        added = txn.append(
            table, number_rows(new_rows, key, _last_id(txn, table, key), work=work)
        )
    return DimensionUpdate(txn[table], added)


def update_dimension_by_key(
    store: TableStore, table: str, incoming: DataFrame, key: str = "id"
) -> DimensionUpdate:
    """Append incoming rows to any table if their caller-supplied keys do not exist yet.

    Rows that would violate the primary key are rejected and reported.
    """
    with work_folder(store.spark) as work, store.publish() as txn:
        validated = materialize(validate_new_keys(incoming, txn[table], key), work)
        is_rejected = isnotnull("reason")
        added, _ = run_concurrently(
            store.spark,
            lambda: txn.append(table, validated.filter(~is_rejected).drop("reason")),
            lambda: txn.report(
                rejected_rows_table(table), validated.filter(is_rejected)
            ),
        )
    return DimensionUpdate(txn[table], added)


def _last_id(snapshot: Snapshot, table: str, key: str) -> int:
    """Return the max id, including fact foreign keys so no new member inherits orphaned facts."""
    ids = snapshot[table].select(key)
    if FACT.name in snapshot and key in FACT_KEY:
        ids = ids.union(snapshot[FACT.name].select(key))
    return get_max_id(ids, key)
