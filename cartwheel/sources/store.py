"""Named tables under one root, updated in a single atomic commit.

Spark's overwrite mode deletes a table before it writes the new one, so a failed job loses the
data. Here every write goes to a new directory, `<root>/_tables/<table>/version=...`, and a small
pointer file, written last, lists the directories of each table. Only then are the part files of CSV
exports moved to their fixed paths, `<root>/<name>`, replacing the previous ones.

A replaced version is retained for one more commit, for in-flight readers. It is then deleted if
this process wrote it; versions written by earlier runs are only listed, by `superseded`.

A root supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from cartwheel.functions.dates import epoch_day
from cartwheel.session import small_tasks
from cartwheel.sources import filesystem
from cartwheel.sources.exports import Export

# Compact a table once it has this many directories, to bound the cost of a read.
FOLDERS_BEFORE_COMPACTION = 32

# Events take about ten bytes each, so a default 128 MB row group has too many rows for one task.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 500_000}

# Partitioned tables hold the events, and so most of the data. Other tables use the session's codec:
# Spark picks broadcast joins by file size, and would broadcast millions of highly compressed orders.
_PARTITIONED_CODEC = "zstd"

# Hidden column of tables with `dated_by` set: each row's date, as days since the Unix epoch.
STORED_DAY = "_day"

_POINTER_NAMES = ("_published", "_working", "_staging")
_PUBLISHED, _WORKING, _STAGING = _POINTER_NAMES
_TABLES_DIR = "_tables"
_VERSION = "version"
_REMOVED = "_removed"


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order of a Parquet table, used for data skipping.

    Spark can skip row groups on a date but not on a timestamp without a time zone. A table that is
    `dated_by` a timestamp column is therefore sorted by a derived `STORED_DAY` column stored with it.
    """

    partition_by: Sequence[str] = ()
    dated_by: str | None = None
    sorted_by: Sequence[str] = ()


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Table:
    """Metadata describing where a table is stored and how to read it.

    `computed` holds SQL expressions for columns whose stored values are stale, and `notes` holds
    job statistics for this version of the data.
    """

    folders: Sequence[str]
    schema: dict
    layout: Layout = DEFAULT_LAYOUT
    key: Sequence[str] = ()
    export: Export | None = None
    computed: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)

    @classmethod
    def restore(cls, metadata: dict) -> Table:
        """Deserialize a table from its entry in a pointer file."""
        export = metadata["export"] and Export(**metadata["export"])
        return cls(
            **{**metadata, "layout": Layout(**metadata["layout"]), "export": export}
        )


@dataclass
class Snapshot:
    """A point-in-time view of a store: its tables, the versions they `replaced`, and job metadata."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    replaced: dict[str, Table] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the table's data paths, oldest first."""
        table = self.tables.get(name, Table([], {}))
        paths = _table_data_paths(self.root, {name: table})
        if export := table.export:
            paths = [*paths, f"{self.root}/{export.place}"]
            paths = [path for path in paths if export.lies_in(self.spark, path)]
        if not paths:
            raise FileNotFoundError(f"No table {name} under {self.root}")
        return paths

    def read(self, name: str, days: Column | None = None) -> DataFrame:
        """Read the table, applying any upserts and deletes.

        `days` is a predicate on `STORED_DAY`, for tables with `dated_by` set. It is applied at scan
        time, so in a keyed table it must keep a key's later versions if it keeps an earlier one.
        """
        base_path, *delta_paths = paths = self.paths(name)
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if table.export:
            return table.export.read(self.spark, paths, schema)

        def scan_filtered(*paths: str) -> DataFrame:
            rows = self.scan(name, paths)
            return (
                rows.filter(days)
                if table.layout.dated_by and days is not None
                else rows
            )

        if table.key and delta_paths:
            changes = scan_filtered(*delta_paths)
            version_window = Window.partitionBy(*table.key).orderBy(
                desc(_VERSION), _REMOVED
            )
            ranked = changes.withColumn("_age", row_number().over(version_window))
            latest = ranked.filter((col("_age") == 1) & col(_REMOVED).isNull()).drop(
                "_age"
            )
            rows = (
                scan_filtered(base_path)
                .join(changes, list(table.key), "left_anti")
                .unionByName(latest)
            )
        else:
            rows = scan_filtered(*paths)
        return rows.selectExpr(
            *[f"{table.computed.get(c, f'`{c}`')} AS `{c}`" for c in schema.names]
        )

    def scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given paths of a Parquet table as stored, including hidden columns."""
        schema = StructType.fromJson(self.tables[name].schema)
        schema.add(STORED_DAY, "integer").add(_REMOVED, "boolean").add(
            _VERSION, "string"
        )
        reader = self.spark.read.option("basePath", _table_dir(self.root, name)).schema(
            schema
        )
        return reader.parquet(*map(filesystem.literal, paths))

    def last_appended(self, name: str, num_appends: int = 1) -> DataFrame:
        """Return the rows added by the table's last `num_appends` appends."""
        table = self.tables[name]
        tables = {name: replace(table, folders=table.folders[-num_appends:])}
        return Snapshot(self.spark, self.root, self.number, tables).read(name)

    def read_or_empty(
        self, name: str, template_df: DataFrame, days: Column | None = None
    ) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with `template_df`'s schema."""
        return self.read(name, days) if name in self else template_df.limit(0)


@dataclass
class Draft(Snapshot):
    """An uncommitted snapshot. It can be read and validated, but only by its writer."""

    written: list[str] = field(default_factory=list)

    def replace(
        self, name: str, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, **options
    ) -> None:
        """Overwrite the table with `rows`. `options` are passed to Spark's Parquet writer."""
        folder = self._write(name, rows, layout, **options)
        self.tables[name] = Table([folder], rows.schema.jsonValue(), layout)

    def export(
        self,
        name: str,
        rows: DataFrame,
        header: Sequence[str] = (),
        place: str | None = None,
    ) -> None:
        """Overwrite the table with `rows`, as CSV published at `<root>/<place or name>`.

        `header` overrides the column names in the files.
        """
        place = place or name
        other_exports = [
            table.export
            for other_name, table in self.tables.copy().items()
            if other_name != name
        ]
        if any(export and export.place == place for export in other_exports):
            raise ValueError(f"Two exports cannot share the folder {place}")
        path = self._new_folder(name)
        export = Export.write(rows, path, place, header or rows.columns)
        self.tables[name] = Table(
            [path.rpartition("/")[2]], rows.schema.jsonValue(), export=export
        )

    def append(
        self, name: str, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> None:
        """Append rows to a Parquet table, creating it with `layout` if it does not exist."""
        self.tables.setdefault(name, Table([], rows.schema.jsonValue(), layout))
        self._merge_small_appends(name)
        table = self.tables[name]
        rows = rows.to(StructType.fromJson(table.schema).toNullable())
        self.amend(
            name, folders=[*table.folders, self._write(name, rows, table.layout)]
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        dated_by: str | None = None,
    ) -> None:
        """Upsert one row per key, and delete the stored rows in `remove` that have no replacement.

        Only the changes are written, sorted by day if `dated_by` is set and by key otherwise; they
        are merged on read. Keys must not be null.
        """
        layout = Layout(dated_by=dated_by, sorted_by=() if dated_by else key)
        table = self.tables.setdefault(name, Table([], rows.schema.jsonValue(), layout))
        if len(table.folders) >= FOLDERS_BEFORE_COMPACTION:
            self.compact(name)
        existing_folders = self.tables[name].folders
        if existing_folders and remove is not None:
            tombstones = remove.withColumn(_REMOVED, lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self.amend(
            name,
            folders=[*existing_folders, self._write(name, rows, table.layout)],
            key=key,
        )

    def compact(self, name: str) -> None:
        """Compact a table's accumulated small writes into a single directory."""
        self.amend(
            name, folders=[self._write(name, self.read(name), self.tables[name].layout)]
        )

    def amend(self, name: str, **description) -> None:
        """Update a table's metadata fields without modifying any files."""
        self.tables[name] = replace(self.tables[name], **description)

    def drop(self, *names: str) -> None:
        """Drop the given tables from the next snapshot, if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def adopt(self, source: Snapshot, names: Sequence[str]) -> None:
        """Register tables from another snapshot under the same root, without copying data."""
        self.tables.update({name: source.tables[name] for name in names})

    def _merge_small_appends(self, name: str) -> None:
        """Compact appends at the threshold, skipping leading ones larger than all later ones combined."""
        table = self.tables[name]
        num_appends = len(
            list(takewhile(lambda folder: "/" not in folder, reversed(table.folders)))
        )
        if num_appends >= FOLDERS_BEFORE_COMPACTION:
            sizes = [
                filesystem.total_size(self.spark, p)
                for p in self.paths(name)[-num_appends:]
            ]
            while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
                del sizes[0]
            compacted_folder = self._write(
                name, self.last_appended(name, len(sizes)), table.layout
            )
            self.amend(name, folders=[*table.folders[: -len(sizes)], compacted_folder])

    def _write(self, name: str, rows: DataFrame, layout: Layout, **options) -> str:
        sort_columns = list(layout.sorted_by)
        if layout.dated_by:
            rows = rows.withColumn(STORED_DAY, epoch_day(layout.dated_by))
            sort_columns.insert(0, STORED_DAY)
        if sort_columns:
            rows = rows.sortWithinPartitions(*layout.partition_by, *sort_columns)
        if layout.partition_by:
            options.setdefault("compression", _PARTITIONED_CODEC)
        path = self._new_folder(name)
        writer = rows.write.options(**PARQUET_OPTIONS, **options)
        # Use small tasks when sorting, since each task buffers all of its input rows.
        with (
            small_tasks(rows.sparkSession)
            if sort_columns or layout.partition_by
            else nullcontext()
        ):
            writer.partitionBy(*layout.partition_by).parquet(path)
        return path.rpartition("/")[2]

    def _new_folder(self, name: str) -> str:
        folder_count = len(self.tables[name].folders) if name in self else 0
        prefix = f"{_VERSION}={self.number:08d}.{folder_count:04d}"
        self.written.append(
            path := filesystem.unique_path(_table_dir(self.root, name), prefix)
        )
        return path


class Store:
    """The published tables under a root."""

    def __init__(self, spark: SparkSession, root: str, pointer: str = _PUBLISHED):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointer = pointer

    def workspace(self) -> Store:
        """Return the working store under this root, for tables not yet visible to readers."""
        return Store(self.spark, self.root, _WORKING)

    def staging(self) -> Store:
        """Return the staging store under this root, for typed rows not yet accepted for loading."""
        return Store(self.spark, self.root, _STAGING)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one for a new root."""
        pointer_dir = f"{self.root}/{self._pointer}"
        latest = filesystem.list_names(self.spark, pointer_dir, "*.json", last=1)
        if not latest:
            return Snapshot(self.spark, self.root)
        metadata = json.loads(
            filesystem.read_text(self.spark, f"{pointer_dir}/{latest[0]}")
        )
        for section in ("tables", "replaced"):
            metadata[section] = {
                name: Table.restore(table) for name, table in metadata[section].items()
            }
        return Snapshot(self.spark, self.root, **metadata)

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.current().read(name)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and commit it atomically, unless the block raises."""
        snapshot = self.current()
        self._move_exports(snapshot)
        draft = Draft(
            self.spark,
            self.root,
            snapshot.number + 1,
            dict(snapshot.tables),
            snapshot.notes,
        )
        try:
            yield draft
            if self.current().number != snapshot.number:
                raise FileExistsError(f"Another writer has changed {self.root}")
        except Exception:
            self._free(draft.written)
            raise
        draft.replaced = {
            n: t for n, t in snapshot.tables.items() if t != draft.tables.get(n)
        }
        metadata = {
            attr: getattr(draft, attr)
            for attr in ("number", "tables", "notes", "replaced")
        }
        metadata_json = json.dumps(metadata, default=asdict)
        filesystem.create_text(
            self.spark, self._pointer_file(draft.number), metadata_json
        )
        self._move_exports(draft)
        expired = {*_table_data_paths(self.root, snapshot.replaced), *draft.written}
        if expired := expired.difference(_table_data_paths(self.root, draft.tables)):
            retained_tables = [
                tables for s in self._all_sets() for tables in (s.tables, s.replaced)
            ]
            self._free(self._unused(expired, retained_tables))
        self._free([self._pointer_file(draft.number - 2)])

    def superseded(self) -> list[str]:
        """List the paths that no table references, for cleanup by the owner's retention policy.

        Call this only while no job is writing, since uncommitted directories are also unreferenced.
        """
        names = filesystem.list_names(self.spark, f"{self.root}/{_TABLES_DIR}")
        version_paths = [
            f"{_table_dir(self.root, name)}/{folder}"
            for name in names
            for folder in filesystem.list_names(
                self.spark, _table_dir(self.root, name), f"{_VERSION}=*"
            )
        ]
        return sorted(self._unused(version_paths, [s.tables for s in self._all_sets()]))

    def free_superseded(self) -> list[str]:
        """Immediately delete the superseded paths written by this process, and return the rest."""
        return self._free(self.superseded())

    def free_replaced(self) -> list[str]:
        """Like `free_superseded`, but only for the files replaced by the latest commit."""
        replaced_paths = _table_data_paths(self.root, self.current().replaced)
        return self._free(
            self._unused(replaced_paths, [s.tables for s in self._all_sets()])
        )

    def _move_exports(self, snapshot: Snapshot) -> None:
        """Swap the exports at their fixed paths. Rerunning completes an interrupted swap."""
        if self._pointer != _PUBLISHED:
            return
        for tables in (snapshot.replaced, snapshot.tables):
            for name, table in tables.items():
                if export := table.export:
                    paths = (
                        *_table_data_paths(self.root, {name: table}),
                        f"{self.root}/{export.place}",
                    )
                    source, target = (
                        paths if tables is snapshot.tables else reversed(paths)
                    )
                    filesystem.move_matching(self.spark, source, export.parts, target)

    def _unused(
        self, paths: Iterable[str], retained_tables: Iterable[Mapping[str, Table]]
    ) -> list[str]:
        """Return the paths, or the files under them, that no retained table references."""
        in_use = {
            path
            for tables in retained_tables
            for path in _table_data_paths(self.root, tables)
        }
        partly_used = {
            folder for path in in_use for folder in filesystem.parent_paths(path)
        }
        pending, unused = list(paths), []
        while pending:
            path = pending.pop()
            if not in_use.isdisjoint([path, *filesystem.parent_paths(path)]):
                continue
            if path in partly_used:
                pending += [
                    f"{path}/{name}" for name in filesystem.list_names(self.spark, path)
                ]
            else:
                unused.append(path)
        return unused

    def _free(self, paths: Iterable[str]) -> list[str]:
        return [
            path for path in paths if not filesystem.remove_if_owned(self.spark, path)
        ]

    def _all_sets(self) -> list[Snapshot]:
        return [
            Store(self.spark, self.root, pointer).current()
            for pointer in _POINTER_NAMES
        ]

    def _pointer_file(self, number: int) -> str:
        return f"{self.root}/{self._pointer}/{number:08d}.json"


def _table_dir(root: str, name: str) -> str:
    return f"{root}/{_TABLES_DIR}/{name}"


def _table_data_paths(root: str, tables: Mapping[str, Table]) -> list[str]:
    return [
        f"{_table_dir(root, name)}/{folder}"
        for name in tables
        for folder in tables[name].folders
    ]
