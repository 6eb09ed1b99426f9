"""Command-line interface. Each command runs one job; paths can use any Spark-supported file system."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from starloom.errors import StarloomError
from starloom.plans import (
    csv_intake,
    daily,
    database_sync,
    dimension_updates,
    extract,
    load,
    places,
    repair,
    resent,
    retraction,
    staged,
    views,
    warehouse,
)
from starloom.queries.catalog import all_queries, describe_queries
from starloom.reports import status
from starloom.reports import warehouse as warehouse_reports
from starloom.schema import DEVICE, LOG, PLACE, STAGED
from starloom.session import build_session
from starloom.sources.database import Database
from starloom.sources.extract_files import write_extract_files
from starloom.sources.files import Files
from starloom.sources.store import TableStore
from starloom.sources.tables import TableFolder, read_table, stream_table
from starloom.streaming import loads as stream_loads
from starloom.streaming import monitors

_Job = Callable[[SparkSession, Namespace], None]
_Argument = tuple[str, dict[str, Any]]

_COMMANDS: list[tuple[_Job, Sequence[_Argument]]] = []

_MERGE_STRATEGIES = {
    "overwrite": staged.merge_overwrite,
    "add-successes": staged.merge_successes,
    "add-failures": staged.merge_failures,
    "whole-extracts": staged.publish_batches,
    "overwrite-and-refresh": views.merge_and_refresh_view,
}
_REPORTS = {
    "quarter_ranking": warehouse_reports.quarter_ranking,
    "successes_by_os": warehouse_reports.successes_by_os,
    "failures_by_os": warehouse_reports.failures_by_os,
    "top_platforms": lambda tables: status.top_platforms(tables[views.STATUS_VIEW]),
    "outdated_devices": lambda tables: status.outdated_devices(
        tables[views.STATUS_VIEW]
    ),
    "status_threshold_sweep": status.threshold_sweep,
    "geography_rollup": warehouse_reports.geography_rollup,
    "platform_os_quarter_cube": warehouse_reports.platform_os_quarter_cube,
    "top_platforms_per_place": warehouse_reports.top_platforms_per_place,
    "flat_star": warehouse_reports.flat_star,
}


def _argument(name: str, description: str, **options: Any) -> _Argument:
    return name, {"help": description, **options}


_WAREHOUSE_ARG = _argument("warehouse", "location of the warehouse")
_STORE_ARG = _argument("store", "location of the store")
_LOG_ARG = _argument("log", "attempt log, as Parquet")
_FOLDER_ARG = _argument("folder", "folder of delivered CSV files")
_STAGED_ARG = _argument("staged", "staging extracts, as Parquet")
_EXTRACTS_ARG = _argument("path", "where the CSV extracts lie")
_INTERVAL_ARG = _argument(
    "--interval", "such as '1 minute'; without it, stop when the input is done"
)
_LOAD_RULE_ARGS = (
    _argument(
        "--mode", "what to do with stored facts", choices=list(load.Mode), required=True
    ),
    _argument(
        "--keep-failure-only", "create facts without a success too", action="store_true"
    ),
)
_OUTPUT_ARGS = (
    _argument("--output", "new folder for the whole result, as Parquet"),
    _argument(
        "--rows", "how many rows to print without --output", type=int, default=50
    ),
)
_DATABASE_ARGS = (
    _argument("--url", "JDBC address of the database", required=True),
    _argument(
        "--properties", "local JSON file of JDBC options, such as user and password"
    ),
)


def _command(*arguments: _Argument) -> Callable[[_Job], _Job]:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(job: _Job) -> _Job:
        _COMMANDS.append((job, arguments))
        return job

    return register


@_command(
    _WAREHOUSE_ARG,
    _argument("--adopt", "folder with the five tables as <name>.parquet"),
)
def init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, empty or from existing tables."""
    store = TableStore(spark, args.warehouse)
    if args.adopt:
        warehouse.adopt_tables(store, TableFolder(spark, args.adopt))
    else:
        warehouse.create_star_schema(store)


@_command(_FOLDER_ARG, _WAREHOUSE_ARG, *_LOAD_RULE_ARGS)
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files in filename order, rejecting invalid files."""
    result = load.load_csv_folder(
        spark, args.folder, args.warehouse, _build_load_rules(args)
    )
    store = TableStore(spark, args.warehouse)
    _read_version_report(store, csv_intake.FILE_VERDICTS, result).filter(
        "NOT accepted"
    ).show(truncate=False)
    _read_version_report(store, load.LOAD_TOTALS, result).show()


@_command(_LOG_ARG, _WAREHOUSE_ARG, *_LOAD_RULE_ARGS)
def load_log(spark: SparkSession, args: Namespace) -> None:
    """Load a log as one batch, quarantining malformed rows."""
    store = TableStore(spark, args.warehouse)
    result = load.load_log(
        store, read_table(spark, args.log, LOG), _build_load_rules(args)
    )
    _read_version_report(store, load.LOAD_TOTALS, result).show()


@_command(
    _LOG_ARG,
    _WAREHOUSE_ARG,
    _argument("--stop-after", "most deliveries to apply", type=int),
)
def load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load deliveries not yet applied to the warehouse."""
    store = TableStore(spark, args.warehouse)
    log_df = read_table(spark, args.log, LOG)
    print(
        f"applied {len(load.load_deliveries(store, log_df, args.stop_after))} deliveries"
    )


@_command(
    _argument("delivery", "its day, as YYYY-MM-DD", type=date.fromisoformat),
    _WAREHOUSE_ARG,
)
def retract(spark: SparkSession, args: Namespace) -> None:
    """Take a delivery that load-deliveries added out of the facts again."""
    retraction.retract_delivery(TableStore(spark, args.warehouse), args.delivery)


@_command(_LOG_ARG, _STORE_ARG)
def drop_resent(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate row ranges resent by later deliveries, store the log and print its location."""
    store = TableStore(spark, args.store)
    resent.drop_resent_rows(store, read_table(spark, args.log, LOG))
    print(*store.snapshot().folders(resent.CLEANED_LOG))


@_command(_LOG_ARG, _STORE_ARG)
def load_daily(spark: SparkSession, args: Namespace) -> None:
    """Load new deliveries into the daily fact table."""
    daily.load_daily_facts(
        TableStore(spark, args.store), read_table(spark, args.log, LOG)
    )


@_command(
    _LOG_ARG,
    _WAREHOUSE_ARG,
    _argument("reports", "location of the store for the reports"),
)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from a log and publish the standard reports."""
    reports_df = views.rebuild_and_report(spark, args.log, args.warehouse, args.reports)
    reports_df.orderBy("report", "ranking", asc_nulls_last("label")).show(
        200, truncate=False
    )


@_command(
    _STAGED_ARG,
    _WAREHOUSE_ARG,
    _argument("--rule", "how to merge", choices=_MERGE_STRATEGIES, required=True),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staging extracts into the fact table."""
    _MERGE_STRATEGIES[args.rule](
        TableStore(spark, args.warehouse), read_table(spark, args.staged, STAGED)
    )


@_command(_STAGED_ARG, _EXTRACTS_ARG)
def export_staged(spark: SparkSession, args: Namespace) -> None:
    """Export staging extracts as CSV files for review and print the output path."""
    print(write_extract_files(read_table(spark, args.staged, STAGED), args.path))


@_command(_LOG_ARG, _WAREHOUSE_ARG, _EXTRACTS_ARG)
def export_log(spark: SparkSession, args: Namespace) -> None:
    """Export a log's counts and dimension ids as a CSV extract for review, without loading it."""
    snapshot = TableStore(spark, args.warehouse).snapshot()
    counts_df = extract.resolved_counts(read_table(spark, args.log, LOG), snapshot)
    print(write_extract_files(counts_df.withColumn("lote", lit(1)), args.path))


@_command(_EXTRACTS_ARG, _WAREHOUSE_ARG)
def merge_csv(spark: SparkSession, args: Namespace) -> None:
    """Add reviewed CSV extracts to the fact table, rejecting invalid extracts."""
    store = TableStore(spark, args.warehouse)
    result = staged.merge_extract_files(store, args.path)
    _read_version_report(store, staged.REJECTED_EXTRACTS, result).show(truncate=False)


@_command(
    _argument("offered", "rows to offer, as Parquet"),
    _STORE_ARG,
    _argument("table", "name of the stored table"),
    _argument("--key", "its key column", default="id"),
    _argument(
        "--match",
        "what makes a row known",
        choices=["cell", "row", "key"],
        default="cell",
    ),
)
def update_dimension(spark: SparkSession, args: Namespace) -> None:
    """Append incoming rows that are not already in the table."""
    store = TableStore(spark, args.store)
    incoming_df = spark.read.parquet(Files(spark).require(args.offered))
    if args.match == "key":
        result = dimension_updates.update_dimension_by_key(
            store, args.table, incoming_df, args.key
        )
    else:
        result = dimension_updates.update_dimension(
            store, args.table, incoming_df, args.key, args.match
        )
    print(f"added {result.added.count()} rows")


@_command(_WAREHOUSE_ARG)
def merge_places(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate places that differ only in case or spacing."""
    places.merge_duplicate_places(TableStore(spark, args.warehouse))


@_command(_WAREHOUSE_ARG)
def repair_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Repair key, foreign key and length constraint violations, quarantining unfixable rows."""
    repair.repair_warehouse(TableStore(spark, args.warehouse))


@_command(_WAREHOUSE_ARG)
def store_view(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and materialize the status view."""
    views.store_status_view(TableStore(spark, args.warehouse))


@_command(
    _argument("name", "the report", choices=_REPORTS), _WAREHOUSE_ARG, *_OUTPUT_ARGS
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report against the warehouse."""
    _write_or_show(
        _REPORTS[args.name](TableStore(spark, args.warehouse).snapshot()), args
    )


@_command(
    _STORE_ARG,
    _argument("statement", "Spark SQL over the store's tables"),
    _argument("--version", "an earlier version to read", type=int),
    *_OUTPUT_ARGS,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query against a store."""
    _write_or_show(
        TableStore(spark, args.store).snapshot(args.version).sql(args.statement), args
    )


@_command(_STORE_ARG)
def tables(spark: SparkSession, args: Namespace) -> None:
    """List a store's current tables and their data directories."""
    snapshot = TableStore(spark, args.store).snapshot()
    for name in snapshot:
        print(name, *snapshot.folders(name), sep="\n  ")


@_command(_STORE_ARG, _argument("table", "name of the stored table"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into one directory, removing any dependency on adopted external files."""
    with TableStore(spark, args.store).publish() as transaction:
        transaction.compact(args.table)


@_command(_WAREHOUSE_ARG, *_DATABASE_ARGS)
def export_database(spark: SparkSession, args: Namespace) -> None:
    """Export the five star schema tables to a relational database."""
    database_sync.export_star(TableStore(spark, args.warehouse), _build_database(args))


@_command(_WAREHOUSE_ARG, *_DATABASE_ARGS)
def import_database(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse from the five star schema tables in a relational database."""
    database_sync.import_star(_build_database(args), TableStore(spark, args.warehouse))


@_command(_FOLDER_ARG, _STORE_ARG, _INTERVAL_ARG)
def stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming CSV files into a typed log table."""
    store = TableStore(spark, args.store)
    stream_loads.ingest_csv(args.folder, store, args.interval).awaitTermination()


@_command(_LOG_ARG, _WAREHOUSE_ARG, _INTERVAL_ARG)
def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Stream connection attempts into the warehouse."""
    log_stream = stream_table(spark, args.log, LOG)
    store = TableStore(spark, args.warehouse)
    stream_loads.load_attempts(log_stream, store, args.interval).awaitTermination()


@_command(_STAGED_ARG, _WAREHOUSE_ARG, _INTERVAL_ARG)
def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of staged rows into the fact table."""
    staged_stream = stream_table(spark, args.staged, STAGED)
    store = TableStore(spark, args.warehouse)
    stream_loads.upsert_staged(staged_stream, store, args.interval).awaitTermination()


@_command(
    _argument(
        "name",
        "what to keep current",
        choices=["status", "alerts", "places", "systems"],
    ),
    _LOG_ARG,
    _WAREHOUSE_ARG,
    _argument("store", "location of a store for this monitor alone"),
    _INTERVAL_ARG,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view or alert list from a stream of connection attempts."""
    log_stream = stream_table(spark, args.log, LOG)
    store = TableStore(spark, args.store)
    snapshot = TableStore(spark, args.warehouse).snapshot()
    launchers = {
        "status": lambda: monitors.live_status(log_stream, store, args.interval),
        "alerts": lambda: monitors.failure_alerts(log_stream, store, args.interval),
        "places": lambda: monitors.new_places(
            log_stream, snapshot[PLACE.name], store, args.interval
        ),
        "systems": lambda: monitors.daily_os_counts(
            log_stream, snapshot[DEVICE.name], store, args.interval
        ),
    }
    launchers[args.name]().awaitTermination()


@_command(
    _argument(
        "name", "one of the queries below", choices=all_queries(), metavar="name"
    ),
    _argument("data_dir", "folder of <table>.parquet tables, which is only read"),
    *_OUTPUT_ARGS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run any job, report, audit or model on a directory of tables."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _build_load_rules(args: Namespace) -> load.LoadRules:
    return load.LoadRules(load.Mode(args.mode), args.keep_failure_only)


def _build_database(args: Namespace) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    return Database(args.url, properties)


def _read_version_report(
    store: TableStore, table_name: str, result: load.LoadResult
) -> DataFrame:
    return store.snapshot(result.version)[table_name].filter(
        col("version") == result.version
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if job is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = describe_queries()
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A failed job commits no changes."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(dict(args.conf or ())), args)
    except (StarloomError, FileNotFoundError) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0
