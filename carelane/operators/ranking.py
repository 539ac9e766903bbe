"""Per-key ranking, deduplication and uniqueness checks.

Spark applies a ``row_number`` limit both before and after the shuffle, so each task shuffles
only its top-ranked rows, even for a heavily skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Column names in ``order_by`` sort ascending with nulls last. Null is treated as a regular key.
    """
    sort_cols = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, using the same ordering rules as `top_n_per_key`."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def keep_latest(
    df: DataFrame, keys: Sequence[str], time_col: str, arrival_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Null times count as latest; ties go to the last arrival."""
    return first_per_key(
        df, keys, [F.desc_nulls_first(name) for name in (time_col, *arrival_cols)]
    )


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count for each key in a ``records`` column."""
    return df.groupBy(*keys).agg(F.expr("count(*) as records"))


def assert_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a lazy check that fails the job on a null or duplicate key.

    The check reuses the partitioning from a deduplication or join on the same key.
    """
    key_count = F.count(key).over(Window.partitionBy(key))
    assertion = F.assert_true(F.expr("_copies = 1"), f"{key} is null or not unique")
    return (
        df.withColumn("_copies", key_count).filter(F.isnull(assertion)).drop("_copies")
    )
