"""Versioned table storage with atomic multi-table commits.

Spark writes one folder at a time, and an overwrite deletes the old data before the new data is
committed. A job therefore writes only new folders and then publishes one small manifest that
lists the folders of every table::

    <location>/manifests/0000000007.json
    <location>/data/7-<token>/<table>-<token>/part-*.parquet

Readers use the latest manifest, so a failed job leaves the previous tables unchanged.
Published folders are immutable and never deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentWriteError, StarloomError
from starloom.sources.files import Files

# CSV is written with a header, quotes escaped by doubling, and whitespace trimming disabled.
# Empty strings are written the same way as nulls and are therefore read back as null.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Each small folder adds read overhead, so compact after this many appends or patches.
MERGE_EVERY = 16


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for a table with data in ``folders`` and an optional external ``source``.

    Rows in ``patches`` supersede all earlier rows with the same ``key``.
    """

    schema: dict[str, Any]
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    source: str | None = None
    partitioned_by: str | None = None
    key: Sequence[str] = ()
    patches: Sequence[str] = ()
    appends: int = 0

    def but(self, **changes: Any) -> _ManifestEntry:
        return replace(self, **changes)


@dataclass
class Snapshot:
    """The tables of one published version.

    ``progress`` holds job progress, such as which deliveries have been applied.
    It is committed atomically with the tables, so the two are always consistent.
    """

    spark: SparkSession
    location: str
    version: int = 0
    progress: dict[str, Any] = field(default_factory=dict)
    _entries: dict[str, _ManifestEntry] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._entries))

    def __getitem__(self, name: str) -> DataFrame:
        entry = self._entry(name)
        dfs = [self._read(entry, [entry.source])] if entry.source else []
        if entry.folders or not dfs:
            dfs.append(self._scan(entry, entry.folders))
        base_df = reduce(DataFrame.unionByName, dfs)
        if not entry.patches:
            return base_df
        return _apply_patches(
            base_df, [self._scan(entry, [patch]) for patch in entry.patches], entry.key
        )

    def partitions(self, name: str, values: Sequence[int]) -> DataFrame:
        """Read the given partitions of a table written by ``Transaction.replace_partitions``."""
        entry = self._entry(name)
        partition_names = {f"{entry.partitioned_by}={value}" for value in values}
        return self._scan(
            entry,
            [path for path in entry.folders if _basename(path) in partition_names],
        )

    def sql(self, statement: str) -> DataFrame:
        """Register every table as a temporary view under its own name and run a SQL statement."""
        for name in self:
            self[name].createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def folders(self, name: str) -> list[str]:
        """Return the paths that hold a table's data files."""
        entry = self._entry(name)
        managed_paths = [
            f"{self.location}/{folder}" for folder in (*entry.folders, *entry.patches)
        ]
        return [entry.source, *managed_paths] if entry.source else managed_paths

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a hash that changes whenever one of the named tables is written."""
        entries = [asdict(self._entry(name)) for name in names]
        return sha256(json.dumps(entries).encode()).hexdigest()

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self:
            raise StarloomError(f"no table {name!r} in {self.location}")
        return self._entries[name]

    def _scan(self, entry: _ManifestEntry, folders: Sequence[str]) -> DataFrame:
        return self._read(entry, [f"{self.location}/{folder}" for folder in folders])

    def _read(self, entry: _ManifestEntry, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        options = FORMAT_OPTIONS[entry.file_format]
        return self.spark.read.load(paths, entry.file_format, schema, **options)


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes, which other readers cannot see.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot, folder: str) -> None:
        progress = dict(base.progress)
        entries = dict(base._entries)
        super().__init__(base.spark, base.location, base.version + 1, progress, entries)
        self._folder = f"data/{_basename(folder)}"

    def create(self, name: str, schema: StructType, source: str | None = None) -> None:
        """Create an empty table, or register the Parquet data at ``source`` without copying it."""
        if name in self:
            raise StarloomError(f"table {name!r} already exists in {self.location}")
        qualified_source = Files(self.spark).require(source) if source else None
        self._entries[name] = _ManifestEntry(
            schema.jsonValue(), source=qualified_source
        )

    def forget(self, name: str) -> None:
        """Drop a table from this version if it exists, without deleting its files."""
        self._entries.pop(name, None)

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Create or replace a table with ``rows``."""
        folder = self._write(name, rows, file_format)
        self._entries[name] = _ManifestEntry(
            rows.schema.jsonValue(), [folder], file_format
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as written.

        Columns are resolved by name, and existing data files are not modified.
        """
        entry = self._entries.get(name) or _ManifestEntry(rows.schema.jsonValue())
        folder = self._write(name, _conform_to_schema(rows, entry), entry.file_format)
        updated_entry = entry.but(
            folders=[*entry.folders, folder], appends=entry.appends + 1
        )
        self._entries[name] = self._merge_appends(name, updated_entry)
        return self._scan(entry, [folder])

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a report table, adding this transaction's ``version`` as a column."""
        return self.append(name, rows.withColumn("version", lit(self.version)))

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert one row per ``key``, writing and returning only these rows.

        Key comparison is null-safe. All upserts to a table must use the same key.
        """
        entry = self._entry(name)
        folder = self._write(name, _conform_to_schema(rows, entry), entry.file_format)
        self._entries[name] = entry.but(key=list(key), patches=[*entry.patches, folder])
        if len(entry.patches) + 1 >= MERGE_EVERY:
            self.compact(name)
        return self._scan(entry, [folder])

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_column: str
    ) -> None:
        """Overwrite the partitions present in ``rows`` and keep the others.

        ``partition_column`` is an integer used only for partitioning, not part of the table schema.
        """
        entry = self._entries.get(name) or _ManifestEntry(
            rows.drop(partition_column).schema.jsonValue()
        )
        folder = self._write(
            name,
            rows.hint("rebalance", partition_column),
            entry.file_format,
            partition_column,
        )
        written_partitions = Files(self.spark).names(
            f"{self.location}/{folder}/{partition_column}=*"
        )
        unchanged_folders = [
            path for path in entry.folders if _basename(path) not in written_partitions
        ]
        new_folders = [f"{folder}/{partition}" for partition in written_partitions]
        self._entries[name] = entry.but(
            folders=unchanged_folders + new_folders, partitioned_by=partition_column
        )

    def compact(self, name: str) -> None:
        """Compact a table into one folder. Skip partitioned tables, which are never fragmented."""
        entry = self._entry(name)
        if entry.partitioned_by is None:
            self.replace(name, self[name], entry.file_format)

    def manifest(self) -> str:
        """Serialize this version's manifest as JSON."""
        tables = {name: asdict(entry) for name, entry in self._entries.items()}
        return json.dumps({"tables": tables, "progress": self.progress}, indent=1)

    def _merge_appends(self, name: str, entry: _ManifestEntry) -> _ManifestEntry:
        """Apply tiered compaction so that the folder count grows logarithmically with appends."""
        folders, count = entry.folders, entry.appends
        while count % MERGE_EVERY == 0:
            merged_folder = self._write(
                name, self._scan(entry, folders[-MERGE_EVERY:]), entry.file_format
            )
            folders = [*folders[:-MERGE_EVERY], merged_folder]
            count = count // MERGE_EVERY
        return entry.but(folders=folders)

    def _write(
        self, name: str, rows: DataFrame, file_format: str, *partition_by: str
    ) -> str:
        folder = f"{self._folder}/{name}-{uuid4().hex[:8]}"
        writer = rows.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(f"{self.location}/{folder}")
        return folder


class TableStore:
    """A location on shared storage that holds a set of tables, such as a warehouse."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._files = Files(spark)
        self.location = self._files.qualify(location)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version`` (the latest by default). Version 0 has no tables."""
        if version is None:
            latest_manifest = self._files.last_name(f"{self.location}/manifests/*.json")
            version = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        if version == 0:
            return Snapshot(self.spark, self.location)
        path = self._manifest_path(version)
        if not self._files.exists(path):
            raise StarloomError(f"no version {version} of {self.location}")
        manifest = json.loads(self._files.read_text(path))
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.location, version, manifest["progress"], entries
        )

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes atomically if the block succeeds."""
        base = self.snapshot()
        folder = self._files.new_folder(f"{self.location}/data", str(base.version + 1))
        txn = Transaction(base, folder.path)
        try:
            yield txn
        except BaseException:
            folder.remove()
            raise
        if not self._files.create_text(
            self._manifest_path(txn.version), txn.manifest()
        ):
            raise ConcurrentWriteError(
                f"version {txn.version} of {self.location} is taken"
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/manifests/{version:010d}.json"


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _conform_to_schema(rows: DataFrame, entry: _ManifestEntry) -> DataFrame:
    """Reorder and cast columns to match the table schema, filling missing columns with null."""
    schema = StructType.fromJson(entry.schema).toNullable()
    unknown_columns = [name for name in rows.columns if name not in schema.names]
    if unknown_columns:
        raise StarloomError(
            f"the stored table has no column {', '.join(unknown_columns)}"
        )
    return rows.to(schema)


def _apply_patches(
    rows: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Merge patches on read: return the unpatched rows plus the latest row for each patched key."""
    indexed_patches = [
        patch.withColumn("_patch", lit(index)) for index, patch in enumerate(patches)
    ]
    changes_df = reduce(DataFrame.unionByName, indexed_patches)
    latest_df = changes_df.groupBy(*key).agg(
        max_by(struct(*rows.columns), "_patch").alias("row")
    )
    join_condition = [col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key]
    unchanged_df = rows.alias("old").join(
        changes_df.alias("new"), join_condition, "left_anti"
    )
    return unchanged_df.unionByName(latest_df.select("row.*"))
