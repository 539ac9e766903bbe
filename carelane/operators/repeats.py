"""Count the distinct rows of a wide table without shuffling the entire table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators.hot_keys import MAX_BROADCAST_KEYS
from carelane.session import materialize_with_count


def count_rows(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and the exact ``distinct_rows``; nulls compare equal.

    Duplicate rows have the same hash of ``hash_cols``, so only rows that share a hash are compared
    in full. The choice of columns affects performance but never results. Duplicate hashes are
    computed eagerly.
    """
    row_hash = F.xxhash64(*hash_cols)
    hash_counts = df.groupBy(row_hash.alias("_hash")).count()
    dup_hashes, num_hashes = materialize_with_count(
        hash_counts.filter("count > 1").select("_hash"), "hashes"
    )
    counts = df.selectExpr("count(*) as total", "0L as repeats")
    if num_hashes:
        dup_hashes = (
            F.broadcast(dup_hashes) if num_hashes <= MAX_BROADCAST_KEYS else dup_hashes
        )
        candidates_df = df.join(dup_hashes, row_hash == F.col("_hash"), "semi")
        dup_counts = candidates_df.groupBy(*df.columns).agg(
            F.expr("count(*) - 1 as _repeats")
        )
        counts = counts.union(dup_counts.selectExpr("0L", "_repeats"))
    return counts.selectExpr(
        "sum(total) as row_count", "sum(total - repeats) as distinct_rows"
    )
