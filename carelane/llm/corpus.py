"""Corpus table access and the settings shared by the corpus queries and pipeline."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Weights assigned to sources round-robin, and the maximum number of epochs per document.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


class Fold(NamedTuple):
    """The documents whose id, cast to string, has a CRC-32 of ``remainder`` modulo ``modulus``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether each row's ``doc_id`` is in the fold, or false for a null id."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


# Hold-out folds, excluded from classifier training so that accuracy can be measured.
QUALITY_HOLD_OUT = Fold(modulus=5, remainder=0)
LANGUAGE_HOLD_OUT = Fold(modulus=4, remainder=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
