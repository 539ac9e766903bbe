"""Resolve tables by name from the warehouse, falling back to the input directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carelane.functions.times import timestamp_ntz_literal
from carelane.sources.drop_folders import FOLDERS, DropFolders
from carelane.sources.schemas import INPUTS
from carelane.sources.warehouse import Snapshot, Warehouse

# Commit metadata key that records the input directory a warehouse was built from.
INPUT_DIR_KEY = "input_dir"


@dataclass(frozen=True)
class Tables:
    """A catalog of ``<name>.parquet`` input tables, overridden by any stored in the warehouse.

    The input staging tables provide the initial state and are read-only. If ``drops`` is set,
    the two raw file tables are read from the drop folders instead. Files extracted after
    ``until`` are excluded.
    """

    spark: SparkSession
    input_dir: str
    drops: DropFolders | None = None
    stored: Snapshot | None = None
    until: datetime | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Tables:
        """Open the tables in an input directory or a built warehouse."""
        snapshot = Warehouse(spark, folder).snapshot()
        return cls(spark, snapshot.marks.get(INPUT_DIR_KEY, folder), stored=snapshot)

    def over(self, snapshot: Snapshot) -> Tables:
        """Return a copy with the same inputs and the given warehouse snapshot."""
        return replace(self, stored=snapshot)

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored_or(name, lambda: self._input(name))

    def is_stored(self, name: str) -> bool:
        """Return whether the table exists in the warehouse."""
        return self.stored is not None and name in self.stored

    def stored_or(
        self, name: str, default_factory: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table from the warehouse if it exists, otherwise call ``default_factory``."""
        return self.stored.read(name) if self.is_stored(name) else default_factory()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table's existing and newly added files as a stream."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.drops and name in FOLDERS:
            return self.drops.files(reader, name)
        # Use a glob so that the path can match either a single file or a directory.
        return reader.schema(INPUTS[name]).parquet(
            f"{self.input_dir}/{{{name}.parquet}}"
        )

    def _input(self, name: str) -> DataFrame:
        if self.drops and name in FOLDERS:
            df = self.drops.files(self.spark.read, name)
        else:
            df = self.spark.read.schema(INPUTS[name]).parquet(
                f"{self.input_dir}/{name}.parquet"
            )
        if self.until and name in FOLDERS:
            df = df.filter(df["extracted_at"] <= timestamp_ntz_literal(self.until))
        return df


def publish(name: str, df: DataFrame) -> DataFrame:
    """Register a model as a temporary view for SQL queries and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
