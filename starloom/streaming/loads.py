"""Streaming loads: CSV files into a typed log, and attempts or staged rows into the fact table.

Each micro-batch writes only the affected facts, as a patch on the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from starloom.operators import facts
from starloom.operators.attempts import normalize
from starloom.operators.csv_records import rejection_verdicts
from starloom.plans.csv_intake import FILE_VERDICTS, validate_and_report_files
from starloom.plans.load import Load
from starloom.plans.progress import cache_max_ids, taken_ids
from starloom.plans.staged import UNRESOLVED_ROWS
from starloom.schema import FACT, FACT_KEY, TYPED_LOG
from starloom.session import run_concurrently
from starloom.sources.deliveries import number_lines, stream_lines, find_skipped_files
from starloom.sources.scratch import materialize, work_folder
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.streaming.sink import create_if_missing, publish_stream

LATEST_ROWS = "winning_rows"


def ingest_csv(
    folder: str, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Watch a folder, accept or reject whole files, and append accepted records to a typed log.

    Empty and hidden files yield no lines, so they are reported at startup and with each batch.
    """

    def find_unreported_files(snapshot: Snapshot) -> DataFrame:
        skipped_df = find_skipped_files(store.spark, folder)
        if FILE_VERDICTS not in snapshot:
            return skipped_df
        return skipped_df.join(snapshot[FILE_VERDICTS], "archivo", "left_anti")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with work_folder(txn.spark) as work_dir:
            numbered_df = number_lines(batch_df, folder, work_dir)
            accepted_df = validate_and_report_files(
                txn, numbered_df, find_unreported_files(txn), work_dir
            )
            txn.append(
                TYPED_LOG.name, normalize(accepted_df).select(*TYPED_LOG.columns)
            )

    lines_df = stream_lines(store.spark, folder)
    create_if_missing(store, TYPED_LOG.name, TYPED_LOG.schema)
    if not (unreported_df := find_unreported_files(store.snapshot())).isEmpty():
        with store.publish() as txn:
            txn.report(FILE_VERDICTS, rejection_verdicts(unreported_df))
    return publish_stream(lines_df, store, "csv_ingest", process_batch, interval)


def load_attempts(
    log_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of raw attempts into the warehouse additively.

    Unlike a batch load, this also creates facts that have only failures. Otherwise the result
    would depend on micro-batch boundaries.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with work_folder(txn.spark) as work_dir:
            Load.scan(txn, batch_df, work_dir).run_as_patch()

    return publish_stream(log_df, store, "additive_load", process_batch, interval)


def upsert_staged(
    staged_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert facts from a stream of staged rows, keeping the highest ``id_fila`` for each key.

    A separate table tracks the latest ``id_fila`` per key, so that an older row arriving out of
    order is ignored.
    """
    key_columns = list(FACT_KEY)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        facts_df, max_ids = txn[FACT.name], taken_ids(txn)
        with work_folder(txn.spark) as work_dir:
            incoming_df = materialize(
                facts.latest_per_key(batch_df, ["id_fila"]), work_dir
            )
            newer_df = _filter_newer_rows(incoming_df, txn[LATEST_ROWS])
            changes_df, last_id = facts.with_spare_ids(
                newer_df, max_ids[FACT.primary_key], work_dir
            )
            merged_df = facts.upsert_overwrite(facts_df, changes_df, changed_only=True)
            run_concurrently(
                txn.spark,
                lambda: txn.upsert(FACT.name, merged_df, [FACT.primary_key]),
                lambda: txn.upsert(
                    LATEST_ROWS, changes_df.select(*key_columns, "id_fila"), key_columns
                ),
                lambda: txn.report(UNRESOLVED_ROWS, facts.filter_unresolved(batch_df)),
            )
        cache_max_ids(txn, {**max_ids, FACT.primary_key: last_id})

    create_if_missing(
        store, LATEST_ROWS, staged_df.select(*key_columns, "id_fila").schema
    )
    return publish_stream(staged_df, store, "upsert_overwrite", process_batch, interval)


def _filter_newer_rows(incoming_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    existing_df = facts.prefilter_by_changed_keys(
        latest_df, incoming_df
    ).withColumnRenamed("id_fila", "winner")
    joined_df = incoming_df.join(existing_df, list(FACT_KEY), "left")
    return joined_df.filter(isnull("winner") | (col("id_fila") > col("winner")))
