"""Atomic loads on plain Parquet using the write-audit-publish pattern.

Overwriting a Parquet table deletes its data before the new rows are validated, and the three marts
cannot be overwritten atomically. Instead, a load writes only to new folders and commits by publishing
a *release*: a small manifest that lists the folders of every table. Readers use the latest
release, so they see all of a load or none of it, and an interrupted load needs no cleanup.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial
from os.path import commonprefix
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from flightmart.functions.times import utc_now
from flightmart.operators.joins import null_safe_join
from flightmart.session import run_concurrently
from flightmart.sources.files import Folder, parent_of
from flightmart.sources.scratch import materialize, scratch_folder, new_scratch_path
from flightmart.sources.table import PARTITION_GLOB, Table, WriteResult

_PUBLISH_LOCK = threading.RLock()


class ConcurrentLoadError(RuntimeError):
    """A concurrent load modified the same table first. The failed load is safe to retry."""

    def __init__(self, names: list[str]) -> None:
        super().__init__(f"changed by another load: {', '.join(names)}")
        self.names = names


class TableMetadata(NamedTuple):
    """A table's data folders and its highest surrogate key."""

    folders: tuple[str, ...] = ()
    last_key: int = 0


class Release:
    """A snapshot of all tables after a load, with the last applied offset of each source."""

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, TableMetadata],
        positions: dict[str, int],
    ) -> None:
        self.spark = spark
        self.tables = tables
        self.positions = positions

    def stored(self, table: Table) -> TableMetadata:
        return self.tables.get(table.name, TableMetadata())

    def read(self, table: Table) -> DataFrame:
        """Read ``table``. If it was never loaded, return an empty DataFrame with the declared schema."""
        return table.read(self.spark, *self.stored(table).folders)


class Load(Release):
    """A transaction that builds the next release. Its writes are visible only to itself until published."""

    def __init__(
        self, base: Release, root: Folder, now: datetime, cleanup: ExitStack
    ) -> None:
        super().__init__(base.spark, dict(base.tables), dict(base.positions))
        self.base = Release(base.spark, dict(base.tables), base.positions)
        self.now = now
        self.rows_written: dict[str, int] = {}
        self.new_folders: list[str] = []
        self.superseded: set[str] = set()
        self._root = root
        self._cleanup = cleanup
        self._key_checks: list[Callable[[], None]] = []

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` only for the duration of this load, so long-running jobs do not leak scratch files."""
        return materialize(
            df, self._cleanup.enter_context(scratch_folder(self.spark, "step"))
        )

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite ``table`` with ``df``, which may be derived from the table itself."""
        return self._insert(table, df, TableMetadata())

    def append(self, table: Table, df: DataFrame) -> WriteResult:
        """Append ``df`` to ``table``. Missing columns are filled with generated keys, defaults or nulls."""
        return self._insert(table, df, self.stored(table))

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data with a table without constraints. The data is never copied or modified."""
        if table.identity or table.required:
            raise ValueError(f"{table.name} has rules to check; use append")
        self.tables[table.name] = TableMetadata(
            (*self.stored(table).folders, Folder(self.spark, path).path)
        )

    def delete(self, table: Table, matching: DataFrame) -> None:
        """Delete rows found in ``matching``, using all of its columns as null-safe join keys."""
        self.rewrite(
            table,
            matching,
            lambda df: null_safe_join(df, matching, matching.columns, "left_anti"),
        )

    def rewrite(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` only to the folders containing a row that matches ``keys_df`` on all of its columns."""
        metadata = self.stored(table)
        if not metadata.folders:
            return
        folder_col = regexp_replace("_file", "/[^/]*$", "")
        file_keys_df = self.read(table).select(
            *keys_df.columns, col("_metadata.file_path").alias("_file")
        )
        files_df = (
            null_safe_join(file_keys_df, keys_df, keys_df.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        matched = {
            PurePosixPath(unquote(path))
            for (path,) in files_df.select(folder_col).distinct().collect()
        }
        # An attached path may be a single file or contain subfolders.
        ancestors = matched.union(*(path.parents for path in matched))
        affected = [
            p
            for p in metadata.folders
            if PurePosixPath(p) in ancestors or PurePosixPath(p).parent in matched
        ]
        if affected:
            unaffected = tuple(p for p in metadata.folders if p not in affected)
            self._write(
                table,
                transform(table.read(self.spark, *affected)),
                onto=metadata._replace(folders=unaffected),
            )

    def compact(self, table: Table) -> None:
        """Compact the small files left by repeated appends into one folder of full-sized files."""
        self._write(
            table, self.read(table), onto=self.stored(table)._replace(folders=())
        )

    def clone(self, table: Table, target: Table) -> None:
        """Make ``target`` a zero-copy clone of ``table``. Folders are immutable, so they can be shared."""
        self.tables[target.name] = self.stored(table)

    def catch_up(self, table: Table, latest: Release) -> None:
        """Reset ``table`` to its state in ``latest``, if present, discarding this load's writes to it."""
        if table.name in latest.tables:
            self.tables[table.name] = self.base.tables[table.name] = latest.stored(
                table
            )

    def drop(self, table: Table) -> None:
        """Remove ``table`` from the release without deleting its files."""
        self.tables.pop(table.name, None)

    def check_keys(self) -> None:
        """Raise on duplicate surrogate keys. New keys above the stored maximum are only checked against each other."""
        run_concurrently(self.spark, *self._key_checks)
        self._key_checks.clear()

    def _insert(self, table: Table, df: DataFrame, onto: TableMetadata) -> WriteResult:
        result = self._write(table, df, onto)
        self.rows_written[table.name] = (
            self.rows_written.get(table.name, 0) + result.count
        )
        return result

    def _write(self, table: Table, df: DataFrame, onto: TableMetadata) -> WriteResult:
        folder = self._root.new_child(f"{table.layer}/{table.short_name}/load")
        self.new_folders.append(folder)
        result = table.write(table.conform(df, self.now, onto.last_key), folder)
        if not result.count:
            self._root.remove_if_own(folder)
            self.tables[table.name] = onto
            return WriteResult(table.read(self.spark), 0)
        folders = (*onto.folders, *result.folders)
        if table.identity and onto.folders and result.least_key <= onto.last_key:
            self._key_checks.append(
                partial(table.check_identity, table.read(self.spark, *folders))
            )
        elif table.identity and result.count > 1:
            self._key_checks.append(partial(table.check_identity, result.rows))
        self.tables[table.name] = TableMetadata(
            folders, max(onto.last_key, result.greatest_key or 0)
        )
        return result


class Warehouse:
    """A collection of tables under one root path on shared storage."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.path
        self._releases = Folder(spark, f"{self.location}/_releases")
        self._number = 0
        self._release = Release(spark, {}, {})
        self._retired: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse scoped to the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def release(self) -> Release:
        """Return the latest release, a consistent snapshot of all tables."""
        with _PUBLISH_LOCK:
            if not self._number or self._releases.exists(
                _release_file_name(self._number + 1)
            ):
                if file_name := self._releases.last_name("*.json"):
                    self._release = self._from_json(self._releases.read_text(file_name))
                    self._number = int(file_name.removesuffix(".json"))
            return self._release

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` from the latest release. Later loads do not affect the returned DataFrame."""
        return self.release().read(table)

    @contextmanager
    def load(self, now: datetime | None = None) -> Iterator[Load]:
        """Publish all writes in the block atomically, or roll them back if the block raises."""
        with ExitStack() as cleanup:
            load = Load(self.release(), self._root, now or utc_now(), cleanup)
            try:
                yield load
                self.publish(load)
            except BaseException:
                for folder in set(load.new_folders) - _get_referenced_folders(
                    self.release()
                ):
                    self._root.remove_if_own(folder)
                raise

    def publish(self, load: Load) -> None:
        """Validate and publish the pending writes of ``load``. Called automatically at the end of its block."""
        load.check_keys()
        self._publish(load)
        load.base = Release(self.spark, dict(load.tables), dict(load.positions))

    def reclaim(self, folders: set[str] | None = None) -> None:
        """Delete the given superseded ``folders`` (all by default), provided this instance wrote them.

        Reads of earlier releases that reference them will then fail.
        """
        with _PUBLISH_LOCK:
            to_delete = self._retired & (self._retired if folders is None else folders)
            self._retired -= to_delete
        for folder in to_delete:
            self._root.remove_if_own(folder)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest release. Only delete them while no load is running."""
        referenced = _get_referenced_folders(self.release())
        partitions = [
            path
            for path in self._root.glob(f"*/*/load-*/{PARTITION_GLOB}")
            if parent_of(path) in referenced
        ]
        return [
            folder
            for folder in self._root.glob("*/*/load-*") + partitions
            if folder not in referenced
        ]

    def _publish(self, load: Load) -> None:
        with _PUBLISH_LOCK:
            latest = self.release()
            tables = _rebase_changes(load.base.tables, load.tables, latest.tables)
            positions = _rebase_changes(
                load.base.positions, load.positions, latest.positions
            )
            if (tables, positions) != (latest.tables, latest.positions):
                self._releases.create_text(
                    _release_file_name(self._number + 1),
                    self._to_json(tables, positions),
                )
                self._number += 1
                self._release = Release(self.spark, tables, positions)
            load.superseded |= (
                _get_referenced_folders(latest) | set(load.new_folders)
            ) - _get_referenced_folders(self._release)
            self._retired |= load.superseded

    def _to_json(
        self, tables: dict[str, TableMetadata], positions: dict[str, int]
    ) -> str:
        """Folders inside the warehouse are saved relative to it, so that it can be moved or copied.

        Snapshots of a growing table start alike, so folders ``shared`` with the table before are only counted.
        """
        entries, previous_folders = {}, ()
        for name, (folders, last_key) in sorted(tables.items()):
            shared_count, previous_folders = (
                len(commonprefix([previous_folders, folders])),
                folders,
            )
            remaining_folders = [
                folder.removeprefix(f"{self.location}/")
                for folder in folders[shared_count:]
            ]
            entries[name] = {
                "shared": shared_count,
                "folders": remaining_folders,
                "last_key": last_key,
            }
        return json.dumps({"tables": entries, "positions": positions}, indent=1)

    def _from_json(self, text: str) -> Release:
        manifest = json.loads(text)
        tables = {}
        folders = ()
        for name, entry in manifest["tables"].items():
            folders = (
                *folders[: entry.get("shared", 0)],
                *map(self._root.resolve, entry["folders"]),
            )
            tables[name] = TableMetadata(folders, entry["last_key"])
        return Release(self.spark, tables, manifest["positions"])


def _release_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _get_referenced_folders(release: Release) -> set[str]:
    """Return the folders referenced by ``release``, plus their parents to cover partitioned writes."""
    referenced = set().union(
        *(metadata.folders for metadata in release.tables.values())
    )
    return referenced | set(map(parent_of, referenced))


def _rebase_changes(base: dict, updated: dict, latest: dict) -> dict:
    """Reapply a load's changes to the latest release, and raise if another load modified the same entries."""
    changed = {
        name
        for name in base.keys() | updated.keys()
        if base.get(name) != updated.get(name)
    }
    if conflicts := sorted(
        name for name in changed if latest.get(name) != base.get(name)
    ):
        raise ConcurrentLoadError(conflicts)
    unchanged = {name: value for name, value in latest.items() if name not in changed}
    return unchanged | {
        name: value for name, value in updated.items() if name in changed
    }
