"""Detect hot keys and mitigate the data skew they cause.

A real patient has a handful of rows, while a dummy patient or an unknown id can account for a
third of a table. The temporal operators use a separate query plan for these *hot* keys. Both
plans are exact, so the choice of hot keys affects performance but never results. Non-hot keys
always use the regular plan, regardless of how many keys are hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column
from carelane.session import estimate_size_bytes, materialize_with_count

# A key is hot if its row count in any one table exceeds this threshold.
HOT_ROWS_SETTING = "spark.carelane.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

MAX_BROADCAST_KEYS = 2_000_000
MAX_SALTS = 4096

# Converts the row threshold to a table size below which detection is skipped: 2 MB by default.
_BYTES_PER_ROW = 40


class KeyColumn(NamedTuple):
    """A DataFrame and key expression to check for hot keys.

    ``pair_limit`` is a lower row threshold for rows that are joined many-to-many with another
    table. ``is_split`` indicates that these rows will be split by salt, so a key's salt count
    scales with its row count in this DataFrame.
    """

    rows: DataFrame
    key: Expression
    pair_limit: int | None = None
    is_split: bool = True


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Hot key hashes and their salt counts; ``listed`` is None if there are no hot keys.

    If ``routed`` is set, input DataFrames are assumed to contain only hot keys.
    """

    listed: DataFrame | None
    routed: bool = False

    def __bool__(self) -> bool:
        return self.listed is not None

    def only(self, df: DataFrame, key: Expression) -> DataFrame:
        """Return the rows with a hot key. A null key can also be hot."""
        if not self:
            return df.limit(0)
        return df if self.routed else self._join(df, key, "semi")

    def without(self, df: DataFrame, key: Expression) -> DataFrame:
        """Return the rows with a non-hot key."""
        if not self:
            return df
        return df.limit(0) if self.routed else self._join(df, key, "anti")

    def tagged(self, df: DataFrame, key: Expression) -> DataFrame:
        """Add a ``_salts`` column with each key's salt count, or null for non-hot keys."""
        if not self:
            return df.withColumn("_salts", F.lit(None).cast("int"))
        return self._join(df, key, "left").drop("_hot_hash")

    def salted(self, df: DataFrame, key: Expression, *salt_cols: str) -> DataFrame:
        """Assign each row a ``_salt`` by hashing ``salt_cols``. Non-hot keys always get 0."""
        salt = F.pmod(F.hash(*salt_cols), F.coalesce("_salts", F.lit(1)))
        return self.tagged(df, key).withColumn("_salt", salt).drop("_salts")

    def copied(self, df: DataFrame, key: Expression) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
        return self.tagged(df, key).withColumn("_salt", salts).drop("_salts")

    def route(
        self, key: str, dfs: Sequence[DataFrame], build_plan: Callable[..., DataFrame]
    ) -> DataFrame:
        """Call ``build_plan(hot, *dfs)`` separately for non-hot and hot keys and union the results.

        ``hot`` is `NO_KEYS` for the non-hot branch. Both branches read the inputs, so these should
        be cheap to compute.
        """
        if not self or self.routed:
            return build_plan(self, *dfs)
        non_hot_df = build_plan(NO_KEYS, *(self.without(df, key) for df in dfs))
        hot_df = build_plan(
            replace(self, routed=True), *(self.only(df, key) for df in dfs)
        )
        return non_hot_df.unionByName(hot_df)

    def _join(self, df: DataFrame, key: Expression, how: str) -> DataFrame:
        return df.join(
            self.listed, F.xxhash64(to_column(key)) == F.col("_hot_hash"), how
        )


NO_KEYS = HotKeys(None)


def find_hot_keys(*key_columns: KeyColumn) -> HotKeys:
    """Find the keys that exceed the row threshold in any of the given columns.

    Runs at most one job, reads only the key columns, and skips small tables. The keys are kept
    in a DataFrame, which is broadcast if it is small and shuffled otherwise.
    """
    hot_dfs = []
    for df, key, pair_limit, is_split in key_columns:
        threshold = int(
            df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        if pair_limit or estimate_size_bytes(df) > threshold * _BYTES_PER_ROW:
            limit = min(threshold, pair_limit or threshold)
            num_salts = (
                f"int(least(ceil(count / {limit}), {MAX_SALTS}))" if is_split else "1"
            )
            counts = df.groupBy(F.xxhash64(to_column(key)).alias("_hot_hash")).count()
            hot_dfs.append(
                counts.filter(f"count > {limit}").withColumn("count", F.expr(num_salts))
            )
    if not hot_dfs:
        return NO_KEYS
    grouped = reduce(DataFrame.union, hot_dfs).groupBy("_hot_hash")
    keys_df, num_keys = materialize_with_count(
        grouped.agg(F.max("count").alias("_salts")), "hot-keys"
    )
    if not num_keys:
        return NO_KEYS
    return HotKeys(F.broadcast(keys_df) if num_keys <= MAX_BROADCAST_KEYS else keys_df)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join two large DataFrames, salting hot keys on the left by a hash of ``salt_col``.

    If ``hot`` is not provided, hot keys are detected from the left side.
    """
    if hot is None:
        hot = find_hot_keys(KeyColumn(left, key))
    if not hot:
        return left.join(right.hint("merge"), key, "left")
    salted_df = hot.salted(left, key, salt_col)
    return salted_df.join(hot.copied(right, key), [key, "_salt"], "left").drop("_salt")
