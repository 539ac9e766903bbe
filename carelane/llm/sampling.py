"""Bounded hash-based sampling, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_prefilter(
    hash_col: Column, sample_size: int, distinct_count: Column
) -> Column:
    """Return whether a 64-bit hash may be among the ``sample_size`` smallest.

    ``distinct_count`` is the approximate number of distinct hashes. Applying this filter first
    avoids shuffling or sorting much more than the sample itself.
    """
    return (hash_col / 2.0**64 + 0.5) * distinct_count <= 1.2 * sample_size + 50


def hash_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the smallest hashes, ordered by hash."""
    hash_col = F.xxhash64(*df.columns)
    (distinct_count,) = df.agg(F.approx_count_distinct(hash_col)).first()
    filtered_df = df.filter(
        hash_prefilter(hash_col, sample_size, F.lit(distinct_count))
    )
    return filtered_df.distinct().orderBy(hash_col).limit(sample_size)
