"""Helpers for reading input columns and passing them through operators without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def row_hash(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash of columns of any type, including maps. Pass ``"*"`` for all columns."""
    return F.xxhash64(F.struct(*columns).cast("string"))


def stashed_column_names(df: DataFrame) -> list[str]:
    """Return the positional names that `stash_columns` assigns to the columns of ``df``."""
    return [f"_{index}" for index in range(len(df.columns))]


def stash_columns(df: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Rename the columns of ``df`` by position and append working columns derived from them."""
    return df.select("*", *working_cols.values()).toDF(
        *stashed_column_names(df), *working_cols
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo `stash_columns` and append ``added_cols``, replacing any columns of the same name."""
    restored_cols = [
        F.col(stashed_name).alias(name)
        for stashed_name, name in zip(
            stashed_column_names(original_df), original_df.columns
        )
        if name.lower() not in added_cols
    ]
    return stashed_df.select(*restored_cols, *added_cols)
