"""Key lookups, prioritised range lookups and size-aware broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.operators.ranking import first_per_key
from carelane.operators.reshape import create_local_dataframe
from carelane.session import materialize_with_count

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly collect a lookup and hint a broadcast, or return it as is if over ``max_rows``."""
    rows = lookup_df.take(max_rows + 1)
    if len(rows) > max_rows:
        return lookup_df
    return F.broadcast(
        create_local_dataframe(lookup_df.sparkSession, rows, lookup_df.schema)
    )


def get_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Eagerly materialise the distinct keys, adding a broadcast hint if the result is small."""
    keys_df, num_keys = materialize_with_count(df.select(*keys).distinct(), "keys")
    return F.broadcast(keys_df) if num_keys <= MAX_BROADCAST_ROWS else keys_df


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``; the complement of `semi_join_keys`."""
    return _null_safe_join(df, keys_df, "anti")


def range_lookup(
    codes: DataFrame,
    ranges: DataFrame,
    *,
    code: str,
    low: str,
    high: str,
    precedence: Sequence[str],
) -> DataFrame:
    """Inner join each distinct code to the highest-priority range that contains it.

    Both bounds are inclusive, and the lowest ``precedence`` value wins, nulls last. Each range is
    bucketed by every first character that it spans, which turns the lookup into an equi-join.
    """
    buckets = F.explode(F.sequence(_first_char_bucket(low), _first_char_bucket(high)))
    bucketed_ranges = ranges.withColumn("_initial", buckets)
    matched_df = (
        codes.select(code)
        .distinct()
        .withColumn("_initial", _first_char_bucket(code))
        .join(bucketed_ranges, "_initial")
        .filter(f"`{code}` between `{low}` and `{high}`")
        .drop("_initial")
    )
    return first_per_key(matched_df, [code], precedence)


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    condition = " and ".join(f"`{name}` <=> `_key_{name}`" for name in keys_df.columns)
    return df.join(
        keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns)),
        F.expr(condition),
        how,
    )


def _first_char_bucket(col_name: str) -> Column:
    """Return the first code point, mapping all non-ASCII characters to a single bucket."""
    return F.least(F.ascii(col_name), F.lit(128))
