"""Parquet tables with atomic per-batch commits for incremental jobs.

Data files are immutable. A batch writes the affected partitions to new folders, then writes a
single JSON commit listing the current folders and the job's progress. If a job stops before
committing, none of its writes are visible and the batch is reprocessed on restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, isnotnull, lit

from ebbwatch.errors import SettingsError
from ebbwatch.runtime import collect_at_most, create_local_df
from ebbwatch.sources import files

MAX_FOLDERS = 128
MAX_PATCHES = 24

# Number of subsequent commits for which a superseded folder is retained.
RETENTION_SETTING = "spark.ebbwatch.keepCommits"

# Increment whenever state written by earlier versions becomes incompatible.
_FORMAT = 2
_PARTITION = "part"
_WHOLE_TABLE = "all"
_PATCH = "patch"
_MAX_PARTITIONS = 1_000_000


def get_partition_values(df: DataFrame, partition_expr: Column) -> set[int]:
    """Return the distinct values of a partition expression, such as a month number, in `df`."""
    values_df = df.select(partition_expr).distinct()
    return {row[0] for row in collect_at_most(values_df, _MAX_PARTITIONS, "partitions")}


class TableStore:
    """Versioned tables in a folder, loaded at the latest commit. Supports one writer at a time.

    Attributes:
        progress: Job metadata saved with each commit, such as the last applied batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._version = 0
        self._tables: dict[str, dict[str, Any]] = {}
        self._removers: dict[str, Callable[[], object]] = {}
        self._last_used: dict[str, int] = {}
        self.progress: dict[str, Any] = {}
        if commits := files.list_folder(spark, f"{folder}/commits"):
            latest_commit = files.read_json(spark, f"{folder}/commits/{commits[-1]}")
            if latest_commit.get("format") != _FORMAT:
                raise SettingsError(
                    f"{folder} holds state in another format; use a new folder"
                )
            self._version = latest_commit["version"]
            self._tables = latest_commit["tables"]
            self.progress = latest_commit["progress"]

    def pin(self, **parameters: object) -> None:
        """Fail if these parameters differ from the values used to build the tables.

        Parameters seen for the first time are saved with the next commit.
        """
        for name, value in parameters.items():
            pinned = self.progress.setdefault(name, repr(value))
            if pinned != repr(value):
                raise SettingsError(f"{self.folder} holds state for {name}={pinned}")

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(
        self, name: str, partitions: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read a table or selected partitions. Return None if the table does not exist."""
        if not self.has(name):
            return None
        folders = self._folders(name)
        if _PATCH in folders:
            return self._read_patched(name)
        keys = (
            folders
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        return self._read_folders(
            name, [path for key in sorted(keys) for path in folders[key]]
        )

    def read_matching(
        self, name: str, df: DataFrame, key: Sequence[str]
    ) -> DataFrame | None:
        """Return stored rows whose key appears in `df`, or None if the table does not exist."""
        keys_df = df.select(*key).distinct()
        return (
            self.read(name).join(keys_df, list(key), "left_semi")
            if self.has(name)
            else None
        )

    def write(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Overwrite a table, optionally partitioning it, and read it back."""
        if partition_expr is None:
            folder = self._new_folder(name)
            df.write.parquet(f"{self.folder}/{folder}")
            new_paths = {_WHOLE_TABLE: folder}
        else:
            new_paths = self._write_by_partition(name, df, partition_expr)
        self._register(name, df, {key: [path] for key, path in new_paths.items()})
        return self.read(name)

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        replaced: Collection[int] = (),
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `replaced`."""
        new_paths = self._write_by_partition(name, df, partition_expr)
        folders = self._folders(name)
        retained = {
            key: paths for key, paths in folders.items() if int(key) not in replaced
        }
        self._register(
            name, df, retained | {key: [path] for key, path in new_paths.items()}
        )

    def append_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        gather: bool = True,
    ) -> DataFrame:
        """Append `df` to a table and read the appended rows back.

        A partition with more than `MAX_FOLDERS` folders is rewritten as one using `compact`.
        If `gather` is False, the rebalance shuffle is skipped and each task writes its own files.
        """
        new_paths = self._write_by_partition(name, df, partition_expr, gather)
        folders = self._folders(name)
        folders |= {
            key: [*folders.get(key, []), path] for key, path in new_paths.items()
        }
        self._register(name, df, folders)
        if fragmented := [
            int(key) for key, paths in folders.items() if len(paths) > MAX_FOLDERS
        ]:
            self.write_partitions(
                name, compact(self.read(name, fragmented)), partition_expr
            )
        return self._read_folders(name, new_paths.values())

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        partition_expr: Column,
    ) -> None:
        """Upsert `changes_df` by key, rewriting the affected partitions.

        The partition must be derived from the key. The changes remain readable as `<name>_changes`.
        They are written only once: the table references their folders alongside those of the
        unchanged rows.
        """
        # A stateful stream's session cannot rebalance, so rebind the batch to the store's session.
        changes_df = create_local_df(self.spark, [], changes_df.schema).unionByName(
            changes_df
        )
        changes_name = f"{name}_changes"
        self.write(changes_name, changes_df, partition_expr)
        if self.has(name):
            # Changes in new partitions are pure inserts, so they are not read back.
            updates_df = self.read(
                changes_name, [int(part) for part in self._folders(name)]
            )
            affected_partitions = get_partition_values(updates_df, partition_expr)
            unchanged_df = self.read(name, affected_partitions).join(
                updates_df, list(key), "left_anti"
            )
            # The empty union validates that the columns match and aligns their order and types.
            unchanged_df = updates_df.limit(0).unionByName(unchanged_df)
            self.write_partitions(
                name, unchanged_df, partition_expr, replaced=affected_partitions
            )
        else:
            self._register(name, changes_df, {})
        folders = self._folders(name)
        for part, paths in self._folders(changes_name).items():
            folders[part] = [*folders.get(part, []), *paths]

    def patch(self, name: str, changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Write a patch replacing all rows for the keys in `changes_df`, and read the new rows back.

        Use this for changes spread across a table. Patches are merged on read and compacted once
        `MAX_PATCHES` accumulate. A row whose non-key columns are all null is a tombstone that
        deletes its key.
        """
        if len(self._folders(name).get(_PATCH, [])) >= MAX_PATCHES:
            self.write(name, self.read(name))
        if not self.has(name):
            return self.write(name, _drop_deleted_rows(changes_df, key))
        folder = self._new_folder(name)
        folders = self._folders(name)
        folders[_PATCH] = [*folders.get(_PATCH, []), folder]
        patch_df = changes_df.withColumn(_PATCH, lit(len(folders[_PATCH])))
        patch_df.write.parquet(f"{self.folder}/{folder}")
        self._tables[name]["key"] = list(key)
        return _drop_deleted_rows(self._read_folders(name, [folder]), key)

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending writes along with the job's progress.

        Folders written by this instance are deleted once no retained commit references them.
        """
        self._version += 1
        self.progress.update(progress)
        manifest = {
            "version": self._version,
            "tables": self._tables,
            "progress": self.progress,
        }
        temp_path = f"{self.folder}/commits/_{uuid.uuid4().hex}"
        files.write_json(self.spark, temp_path, {"format": _FORMAT, **manifest})
        files.atomic_rename(
            self.spark, temp_path, f"{self.folder}/commits/{self._version:012d}.json"
        )

        self._last_used |= dict.fromkeys(
            self._used_folders() & set(self._removers), self._version
        )
        min_version = self._version - int(self.spark.conf.get(RETENTION_SETTING, "10"))
        for folder in [
            folder
            for folder, version in self._last_used.items()
            if version < min_version
        ]:
            del self._last_used[folder]
            self._removers.pop(folder)()

    def superseded_folders(self) -> list[str]:
        """List folders the latest commit no longer references, including those from earlier runs."""
        written_folders = {
            f"{name}/{entry}"
            for name in self._tables
            for entry in files.list_folder(self.spark, f"{self.folder}/{name}")
            if int(entry.split("-")[0]) <= self._version
        }
        return [
            f"{self.folder}/{folder}"
            for folder in sorted(written_folders - self._used_folders())
        ]

    def _used_folders(self) -> set[str]:
        path_lists = (
            paths for name in self._tables for paths in self._folders(name).values()
        )
        return {"/".join(path.split("/")[:2]) for paths in path_lists for path in paths}

    def _folders(self, name: str) -> dict[str, list[str]]:
        return self._tables[name]["folders"] if self.has(name) else {}

    def _read_patched(self, name: str) -> DataFrame:
        folders = self._folders(name)
        key = self._tables[name]["key"]
        base_df = self._read_folders(name, folders[_WHOLE_TABLE])
        patches_df = self._read_folders(name, folders[_PATCH], f"{_PATCH} int")
        patch_age = F.max(_PATCH).over(Window.partitionBy(*key)) - col(_PATCH)
        latest_df = (
            patches_df.withColumn(_PATCH, patch_age)
            .filter(col(_PATCH) == 0)
            .drop(_PATCH)
        )
        return _drop_deleted_rows(latest_df, key).unionByName(
            base_df.join(patches_df, key, "left_anti")
        )

    def _read_folders(
        self, name: str, paths: Collection[str], *extra_columns: str
    ) -> DataFrame:
        schema = ", ".join([self._tables[name]["schema"], *extra_columns])
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _write_by_partition(
        self, name: str, df: DataFrame, partition_expr: Column, gather: bool = True
    ) -> dict[str, str]:
        folder = self._new_folder(name)
        output_df = df.withColumn(_PARTITION, partition_expr)
        if gather:
            output_df = output_df.hint("rebalance", _PARTITION)
        output_df.write.partitionBy(_PARTITION).parquet(f"{self.folder}/{folder}")
        entries = files.list_folder(self.spark, f"{self.folder}/{folder}")
        return {
            entry.removeprefix(f"{_PARTITION}="): f"{folder}/{entry}"
            for entry in entries
        }

    def _new_folder(self, name: str) -> str:
        path, cleanup = files.allocate_temp_folder(
            self.spark, f"{self.folder}/{name}/{self._version + 1}"
        )
        folder = path.removeprefix(f"{self.folder}/")
        self._removers[folder], self._last_used[folder] = cleanup, self._version
        return folder

    def _register(
        self, name: str, df: DataFrame, folders: dict[str, list[str]]
    ) -> None:
        self._tables[name] = {
            "schema": df.schema.toNullable().toDDL(),
            "folders": folders,
        }


def _drop_deleted_rows(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    not_null_checks = [
        isnotnull(name) for name in changes_df.columns if name not in key
    ]
    return changes_df.filter(array_contains(array(*not_null_checks), True))
