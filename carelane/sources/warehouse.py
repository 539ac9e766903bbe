"""Atomic writes to Parquet tables.

Parquet cannot be updated in place, and overwriting a directory deletes the old data before the new
data is durable. Every write therefore goes to a new directory and becomes visible only when a small
commit file references it. A commit can cover multiple tables along with metadata (``marks``) that
records completed work. Existing files are never overwritten or deleted.

A warehouse supports one writing Spark application at a time and any number of readers.
"""

from __future__ import annotations

import dataclasses
import json
import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelane.operators.lookup import anti_join_keys
from carelane.operators.ranking import first_per_key
from carelane.operators.reshape import create_local_dataframe, union_by_name
from carelane.session import new_scratch_path
from carelane.sources.filesystem import FileSystem

# Partition label for unpartitioned writes.
UNPARTITIONED = ""

# Partition label for null partition values, and the directory name Spark uses for them.
UNDATED = "undated"
_NULL_FOLDER = "part=__HIVE_DEFAULT_PARTITION__"

# Number of appends to a partition before its directories are compacted into one.
MAX_FOLDERS = 200

_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified a table during the current transaction."""


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """The state of the warehouse as of a commit.

    ``tables`` holds each table's schema, directory-to-partition mapping, upsert key (if it has
    been patched) and source directories (if lineage was recorded).
    """

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, dict]
    marks: dict[str, str | int]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> dict[str, str]:
        """Return the table's directory-to-partition mapping, empty if the table does not exist."""
        return self.tables[table]["folders"] if table in self else {}

    def stale_partitions(self, table: str, source: str) -> set[str] | None:
        """Return the partitions of ``source`` that changed since ``table`` was derived from it.

        Return None if `Change.note_source` recorded no lineage or the source is unpartitioned.
        """
        previous = self.tables.get(table, {}).get("sources", {}).get(source)
        current = self.folders(source)
        if not previous or UNPARTITIONED in (previous | current).values():
            return None
        return {partition for _, partition in previous.items() ^ current.items()}

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        schema = StructType.fromJson(self.tables[table]["schema"])
        paths = {
            f"{self.root}/{folder}": partition
            for folder, partition in self.folders(table).items()
            if partitions is None or partition in partitions
        }
        reader = self.spark.read.schema(schema)
        df = (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )
        if (key_cols := self.tables[table].get("key")) and len(
            set(paths.values())
        ) < len(paths):
            patches_df = df.filter("_patch is not null")
            latest_df = first_per_key(
                patches_df, key_cols, [F.desc("_patch"), "_removed"]
            )
            unpatched_df = anti_join_keys(
                df.filter("_patch is null"), patches_df.select(*key_cols)
            )
            df = unpatched_df.union(latest_df.filter("not _removed"))
        return df.drop("_patch", "_removed")


class Change:
    """A transaction whose writes commit atomically. Writes return their rows, read from storage."""

    def __init__(self, base: Snapshot, files: FileSystem):
        self.base = base
        self.tables: dict[str, dict] = {}
        self.marks: dict[str, str | int] = {}
        self._files = files

    @property
    def view(self) -> Snapshot:
        """The base snapshot with this transaction's uncommitted writes applied."""
        return dataclasses.replace(self.base, tables=self.base.tables | self.tables)

    def replace(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(table, df, partition, kept={})

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Append ``df``, first compacting any partition that has reached `MAX_FOLDERS`."""
        folder_counts = Counter(self.view.folders(table).values())
        if to_compact := {
            part for part, count in folder_counts.items() if count >= MAX_FOLDERS
        }:
            self.replace_partitions(
                table, self.view.read(table, to_compact), partition, to_compact
            )
        return self._write(table, df, partition, self.view.folders(table))

    def patch(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        partition: Column,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df`` on ``key_cols``.

        Only the upserts and tombstones are written. They are merged on read until `append` compacts
        the partition. The key must be unique, may contain nulls, and must determine the partition.
        """
        patch_dfs = [df.withColumn("_removed", F.lit(False))]
        if removed is not None:
            patch_dfs.append(
                removed.select(*key_cols).withColumn("_removed", F.lit(True))
            )
        self.append(
            table,
            union_by_name(patch_dfs).withColumn("_patch", F.lit(self.base.number)),
            partition,
        )
        self.tables[table]["key"] = list(key_cols)

    def keep_as(self, clone_name: str, table: str) -> None:
        """Create a persistent, zero-copy clone of the table's current state."""
        self.tables[clone_name] = self.view.tables[table]

    def note_source(self, table: str, source: str) -> None:
        """Record the current state of ``source`` as the table's lineage, until its next write."""
        self.tables[table] = self.tables[table] | {
            "sources": {source: self.view.folders(source)}
        }

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None,
        to_replace: Collection[str],
    ) -> DataFrame:
        """Replace the given partitions with ``df``, leaving the others unchanged."""
        folders = self.view.folders(table)
        retained_folders = {
            folder: part for folder, part in folders.items() if part not in to_replace
        }
        return self._write(table, df, partition, retained_folders)

    def _write(
        self, table: str, df: DataFrame, partition: Column | None, kept: dict[str, str]
    ) -> DataFrame:
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.base.root}/{folder}"
        if partition is None:
            df.write.parquet(path)
            new_folders = {folder: UNPARTITIONED}
        else:
            df.withColumn("part", partition).write.partitionBy("part").parquet(path)
            new_folders = {
                f"{folder}/{name}": (
                    UNDATED if name == _NULL_FOLDER else name.removeprefix("part=")
                )
                for name in self._files.names(f"{path}/part=*")
            }
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": {**kept, **new_folders},
        }
        return self.base.spark.read.schema(df.schema).parquet(
            path, recursiveFileLookup=True
        )


class Warehouse:
    """A directory of tables on storage shared by the whole cluster.

    If ``root`` is omitted, a new scratch warehouse under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a commit version, by default the latest. Version 0 is empty."""
        if version is None:
            version = self._last_commit()
        state = {"tables": {}, "marks": {}}
        if version:
            state = json.loads(self._files.read_text(self._commit_file(version)))
        return Snapshot(self.spark, self.root, version, **state)

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table in a single commit and return it, read from storage."""
        with self.change() as change:
            return change.replace(table, df)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded versions and failed writes, for manual cleanup.

        Call only when no writer is active, since uncommitted writes are also unreferenced.
        """
        snapshot, unused = self.snapshot(), []
        referenced = {
            folder for table in snapshot.tables for folder in snapshot.folders(table)
        }
        for table in snapshot.tables:
            for name in self._files.names(f"{self.root}/{table}/*"):
                write_folder = f"{table}/{name}"
                partition_folders = self._files.names(
                    f"{self.root}/{write_folder}/part=*"
                )
                folders = [f"{write_folder}/{part}" for part in partition_folders] or [
                    write_folder
                ]
                unused += [
                    f"{self.root}/{folder}"
                    for folder in folders
                    if folder not in referenced
                ]
        return unused

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that atomically commits writes and metadata if the block succeeds."""
        change = Change(self.snapshot(), self._files)
        yield change
        if not change.tables and not change.marks:
            return
        with _COMMIT_LOCK:
            latest = self.snapshot()
            for table in change.tables:
                if latest.folders(table) != change.base.folders(table):
                    raise ConcurrentWriteError(f"{table} was changed by another writer")
            state = {
                "tables": latest.tables | change.tables,
                "marks": latest.marks | change.marks,
            }
            self._files.publish_text(
                self._commit_file(latest.number + 1), json.dumps(state)
            )

    def _last_commit(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"
