"""Atomic commits across multiple Parquet tables.

A job writes its output to its own run folder, then commits a versioned manifest that lists every table's folders.
Readers use the latest manifest, so they never see partial output and a failed job needs no cleanup. Loads append
folders and rewrite only the files that contain changed rows (copy-on-write), so a read is a plain scan.
"""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from lotwise.operators.clustering import cluster_by_range
from lotwise.operators.lookups import KeyLookup
from lotwise.operators.rows import union_all
from lotwise.runtime.files import SharedPath, last_number
from lotwise.schemas import Table
from lotwise.sources.tables import empty_table, write_table

MAX_FOLDERS = 24
FILE_COLUMN = "stored_in"


class ConcurrentWriteError(RuntimeError):
    """Another job committed this version first. None of this job's writes are visible; rerun it."""


class Folder(NamedTuple):
    """A folder of a table's Parquet files. `path` is relative to the root, or a full URI for external files.

    `files` lists the active files as suffixes of `path`. The default, an empty suffix, covers the entire folder.
    """

    path: str
    rows: int
    highest_id: int
    files: Sequence[str] = ("",)


class Rewrite(NamedTuple):
    """Upsert lineage: `result` holds the incoming (`offered`) rows plus the `outdated` rows with unmatched ids."""

    result: Folder
    offered: Folder
    outdated: Sequence[Folder]


def _folder(entry: Sequence) -> Folder:
    return Folder(*entry[:-1], tuple(entry[-1]))


def _manifest_path(spark: SparkSession, root: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{root}/_versions/{version:09d}.json")


class Snapshot:
    """A consistent, immutable version of the tables under `root`. Version 0 is the state before the first commit."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict[str, dict]
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self._tables = tables

    @staticmethod
    def open(spark: SparkSession, root: str, version: int | None = None) -> "Snapshot":
        """Open the snapshot at `version`, defaulting to the latest committed one."""
        if version is None:
            version = last_number(
                lambda number: _manifest_path(spark, root, number).exists()
            )
        tables = (
            json.loads(_manifest_path(spark, root, version).read_text())["tables"]
            if version
            else {}
        )
        return Snapshot(spark, root, version, tables)

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables, including empty ones."""
        return sorted(self._tables)

    def table(self, name: str) -> Table:
        """Return the definition that a table was written with. Raises FileNotFoundError if it does not exist."""
        if name not in self._tables:
            raise FileNotFoundError(
                f"table {name} not found at {self.root}, which has {self.table_names()}"
            )
        return Table.from_json(name, self._tables[name]["layout"])

    def folders(self, table: Table) -> list[Folder]:
        """Return the table's data folders."""
        return [
            _folder(entry)
            for entry in self._tables.get(table.name, {}).get("folders", [])
        ]

    def last_rewrite(self, table: Table) -> Rewrite | None:
        """Return the latest upsert that rewrote files, if recorded. Only tracked for tables with surrogate keys."""
        if not (rewrite := self._tables.get(table.name, {}).get("rewrite")):
            return None
        result, incoming, outdated = rewrite
        return Rewrite(
            _folder(result), _folder(incoming), [_folder(entry) for entry in outdated]
        )

    def files(self, table: Table, folder: Folder) -> set[str]:
        """Return the active files in one of the table's folders, as suffixes of the folder path."""
        if all(folder.files):
            return set(folder.files)
        prefix = self._prefix(folder)
        return {
            _path(file).removeprefix(prefix)
            for file in self._scan(table, [folder]).inputFiles()
        }

    def highest_id(self, table: Table) -> int:
        """Return an upper bound on the table's surrogate keys."""
        return max((folder.highest_id for folder in self.folders(table)), default=0)

    def read(
        self,
        table: Table,
        folders: Sequence[Folder] | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        """Read the table, or only `folders`, with its declared schema. `with_files` adds file paths as FILE_COLUMN."""
        folders = self.folders(table) if folders is None else folders
        groups = [[folder] for folder in folders if ":" in folder.path] + [
            [folder for folder in folders if ":" not in folder.path]
        ]
        scan_dfs = [self._scan(table, group) for group in groups if group] or [
            empty_table(self.spark, table)
        ]
        file_exprs = (
            [f"{'_metadata.file_path' if folders else 'string(NULL)'} AS {FILE_COLUMN}"]
            if with_files
            else []
        )
        return union_all(
            df.selectExpr(*table.schema.names, *file_exprs) for df in scan_dfs
        )

    def begin(self) -> "Draft":
        """Begin a transaction for the next version."""
        return Draft(self.spark, self.root, self.version + 1, dict(self._tables))

    def _location(self, folder: Folder) -> str:
        return folder.path if ":" in folder.path else f"{self.root}/{folder.path}"

    def _prefix(self, folder: Folder) -> str:
        return SharedPath(self.spark, self._location(folder)).without_scheme()

    def _scan(self, table: Table, folders: Sequence[Folder]) -> DataFrame:
        """Read `folders` in one scan. The two options enable partition discovery across folders and single files."""
        reader = self.spark.read.schema(table.schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        if any(file for folder in folders for file in folder.files):
            reader = reader.option(
                "basePath", folders[0].path if ":" in folders[0].path else self.root
            )
        return reader.parquet(
            *(
                self._location(folder) + file
                for folder in folders
                for file in folder.files
            )
        )


class Draft(Snapshot):
    """An open transaction for the next version. It reads its own writes, which others see only after `commit`.

    Writes may come from multiple threads. Each returns the written rows, including columns outside the declared schema.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, tables: dict[str, dict]
    ):
        super().__init__(spark, root, version, tables)
        self.started_at = datetime.now(UTC).replace(tzinfo=None)
        self._run = f"runs/{version:09d}-{uuid.uuid4().hex[:12]}"
        self._lock = Lock()

    def report_path(self, name: str) -> str:
        """Return the path for a run report, alongside this run's tables."""
        return f"{self.root}/{self._run}/{name}"

    def create(self, table: Table) -> None:
        """Register a table, preserving its rows if it already exists."""
        self._record(table)

    def take_over(self, table: Table, location: str) -> None:
        """Register existing Parquet files in place as the table's contents. The files are never modified."""
        source_path = SharedPath(self.spark, location)
        source_path.require(f"table {table.name}")
        stats = (
            self._scan(table, [Folder(str(source_path), 0, 0)])
            .agg(*_table_stats_columns(table))
            .first()
        )
        self._record(
            table, Folder(str(source_path), *stats), instead_of=self.folders(table)
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`."""
        return self.append(table, rows, instead_of=self.folders(table))

    def append(
        self, table: Table, rows: DataFrame, instead_of: Sequence[Folder] = ()
    ) -> DataFrame:
        """Append rows, replacing the `instead_of` folders. The new keys must not exist in the remaining folders."""
        folder, written_df = self._write(table, rows)
        self._record(table, folder, instead_of=instead_of)
        return written_df

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows on `table.identity`. If `rows` has the matched rows' FILE_COLUMN, the file lookup is skipped."""
        existing_folders = self.folders(table)
        merge_keys = list(table.identity)
        incoming, written_df = self._write(table, rows)
        matched_df = written_df
        if FILE_COLUMN not in rows.columns:
            candidates_df = self.read(table, existing_folders, with_files=True)
            if table.id_column and existing_folders:
                candidates_df = KeyLookup(written_df.select(table.id_column)).likely_in(
                    candidates_df
                )
            matched_df = candidates_df.join(written_df, merge_keys, "left_semi")
        touched_files = (
            {
                _path(file)
                for (file,) in matched_df.select(FILE_COLUMN)
                .dropna()
                .distinct()
                .collect()
            }
            if existing_folders
            else set()
        )
        outdated = []
        for folder in existing_folders:
            prefix = self._prefix(folder)
            if stale_files := {
                path.removeprefix(prefix)
                for path in touched_files
                if f"{path}/".startswith(f"{prefix}/")
            }:
                untouched_files = sorted(self.files(table, folder) - stale_files)
                self._record(
                    table, folder._replace(files=untouched_files), instead_of=[folder]
                )
                outdated.append(folder._replace(files=sorted(stale_files)))
        if outdated:
            self._rewrite(table, incoming, outdated)
        else:
            self._record(table, incoming)
        return written_df.drop(FILE_COLUMN)

    def compact(self, table: Table, folders: Sequence[Folder] | None = None) -> None:
        """Compact the given folders (all by default) into one to speed up reads. The data is unchanged."""
        df = self.read(table, folders)
        self.append(
            table,
            _clustered(table, df, sized_like=df),
            instead_of=folders or self.folders(table),
        )

    def commit(self) -> Snapshot:
        """Commit all writes atomically. A table over MAX_FOLDERS has the smaller half of its folders compacted first."""
        for table in map(self.table, self.table_names()):
            if len(folders := self.folders(table)) > MAX_FOLDERS:
                self.compact(
                    table,
                    sorted(folders, key=lambda folder: folder.rows)[
                        : len(folders) // 2
                    ],
                )
        manifest = {
            "run": self._run,
            "started_at": self.started_at.isoformat(),
            "tables": self._tables,
        }
        try:
            _manifest_path(self.spark, self.root, self.version).publish_text(
                json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another job published version {self.version} of {self.root}"
            ) from exc
        return Snapshot(self.spark, self.root, self.version, dict(self._tables))

    def _write(self, table: Table, rows: DataFrame) -> tuple[Folder, DataFrame]:
        path = f"{self._run}/{table.name}-{uuid.uuid4().hex[:8]}"
        stats = Observation()
        observed_df = rows.observe(stats, *_table_stats_columns(table))
        written_df = write_table(
            observed_df,
            f"{self.root}/{path}",
            table.partition_by,
            table.sort_by,
            table.found_by,
        )
        return Folder(path, **stats.get), written_df

    def _rewrite(
        self, table: Table, incoming: Folder, outdated: Sequence[Folder]
    ) -> None:
        existing_df = self.read(table, outdated)
        incoming_df = self.read(table, [incoming])
        if table.id_column:
            unmatched_df = KeyLookup(incoming_df.select(table.id_column)).rows_not_in(
                existing_df
            )
        else:
            unmatched_df = existing_df.join(
                incoming_df, list(table.identity), "left_anti"
            )
        result, _ = self._write(
            table,
            _clustered(
                table, unmatched_df.unionByName(incoming_df), sized_like=existing_df
            ),
        )
        self._record(
            table,
            result,
            rewrite=Rewrite(result, incoming, outdated) if table.id_column else None,
        )

    def _record(
        self,
        table: Table,
        *new_folders: Folder,
        instead_of: Sequence[Folder] = (),
        rewrite: Rewrite | None = None,
    ) -> None:
        with self._lock:
            folders = [
                folder
                for folder in (*self.folders(table), *new_folders)
                if folder.rows and folder.files
            ]
            active_folders = [folder for folder in folders if folder not in instead_of]
            rewrite = rewrite or self.last_rewrite(table)
            rewrite_metadata = (
                {"rewrite": rewrite}
                if rewrite and rewrite.result in active_folders
                else {}
            )
            self._tables[table.name] = {
                "layout": table.to_json(),
                "folders": active_folders,
            } | rewrite_metadata


def read_published(
    spark: SparkSession, root: str, name: str, version: int | None = None
) -> DataFrame:
    """Read any table under `root` by name, such as a report or the load log. Defaults to the latest version."""
    snapshot = Snapshot.open(spark, root, version)
    return snapshot.read(snapshot.table(name))


def _clustered(table: Table, rows: DataFrame, sized_like: DataFrame) -> DataFrame:
    return (
        cluster_by_range(rows, table.cluster_by, sized_like.count())
        if table.cluster_by
        else rows
    )


def _table_stats_columns(table: Table) -> tuple[Column, Column]:
    return expr("count(*) AS rows"), expr(
        f"coalesce(max({table.id_column or 0}), 0) AS highest_id"
    )


def _path(uri: str) -> str:
    return unquote(urlparse(uri).path)
