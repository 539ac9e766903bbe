"""As-of joins and next-row lookups, computed in a single window pass per key.

A running minimum or maximum over time-ordered rows avoids a many-to-many join. Hot keys are
partitioned into hourly slices that are processed in parallel; each slice starts with a seed row
holding the aggregate of all preceding slices. Joins also salt any slices that are still too
large, as happens when timestamps are recorded as dates only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column
from carelane.functions.times import since_epoch
from carelane.operators.hot_keys import HotKeys, KeyColumn, find_hot_keys
from carelane.operators.reshape import union_by_name

Direction = Literal["backward", "forward"]
MinMaxAggregate = Callable[[Expression], Column]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: Expression,
    left_time: str,
    right_time: str,
    direction: Direction,
    payload: Sequence[str],
    ties: Sequence[Expression] = (),
    hot: HotKeys,
) -> DataFrame:
    """Add the ``payload`` columns of the nearest right row with the same key to each left row.

    A backward join matches the latest right row at or before the left time; a forward join matches
    the earliest at or after it. Equal timestamps are resolved by ``ties``, ascending with nulls
    last. Null keys and null times never match, and unmatched left rows get nulls.
    """
    epoch_micros = since_epoch("microsecond", right_time)
    fields = {"_distance": epoch_micros if direction == "forward" else -epoch_micros}
    for i, tiebreaker in enumerate(ties):
        fields[f"_lacks{i}"] = F.isnull(to_column(tiebreaker))
        fields[tiebreaker if isinstance(tiebreaker, str) else f"_tie{i}"] = to_column(
            tiebreaker
        )
    fields |= {name: to_column(name) for name in payload}
    joined_df = running_aggregate_join(
        left,
        right,
        key=key,
        left_time=left_time,
        right_time=right_time,
        direction=direction,
        extreme=F.min,
        value=F.struct(*(value.alias(name) for name, value in fields.items())),
        name="_match",
        hot=hot,
    )
    return joined_df.selectExpr("*", *(f"_match.`{name}`" for name in payload)).drop(
        "_match"
    )


def running_aggregate_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: Expression,
    left_time: Expression,
    right_time: Expression,
    direction: Direction,
    extreme: MinMaxAggregate,
    value: Expression,
    name: str,
    hot: HotKeys,
) -> DataFrame:
    """For each left row, aggregate ``value`` over the matching right rows.

    ``extreme`` is ``F.min`` or ``F.max``. Right rows match if they have the same key and a time at
    or before the left time (backward), or at or after it (forward). Null keys and null times never
    match.
    """
    right_df = right.select(to_column(key), to_column(right_time), to_column(value))
    right_df = right_df.toDF("_key", "_time", "_value").filter(
        "_key is not null and _time is not null"
    )
    left_df = left.withColumns(
        {"_key": to_column(key), "_time": to_column(left_time), "_asks": F.lit(True)}
    )
    partition_cols = ["_key"]
    if hot:
        hot_right = (
            hot.only(right_df, "_key")
            .groupBy("_key", "_time")
            .agg(_aggregate_value(extreme))
        )
        hot_left = hot.only(left_df, "_key").select("_key", "_time")
        seeds = _aggregate_prior_slices(
            union_by_name([hot_right, hot_left]), extreme, direction
        )
        non_hot_right = hot.without(right_df, "_key")
        right_df = union_by_name(
            [non_hot_right, hot_right.withColumn("_slice", _time_slice()), seeds]
        )
        left_df = _with_hot_key_slices(left_df, hot)
        partition_cols = ["_key", "_slice"]
        if hot_slices := find_hot_keys(
            KeyColumn(hot_left, F.struct("_key", _time_slice()))
        ):
            slice_key = F.struct(*partition_cols)
            left_df = hot_slices.salted(left_df, slice_key, *left.columns)
            right_df = hot_slices.copied(right_df, slice_key)
            partition_cols.append("_salt")
    right_first = [F.asc_nulls_first("_asks")]
    result_df = _compute_running_aggregate(
        union_by_name([left_df, right_df]),
        partition_cols,
        extreme,
        direction,
        right_first,
        name,
    )
    return result_df.filter("_asks").drop("_asks")


def with_next_timestamp(
    df: DataFrame, *, key: str, time: str, ties: Sequence[str], name: str, hot: HotKeys
) -> DataFrame:
    """Add the next row's timestamp within each key, ordered by ``time`` and ``ties``, nulls last.

    Timestamps must not be null. Rows with a null key form a single group.
    """
    keyed_df = df.withColumns(
        {"_key": to_column(key), "_time": to_column(time), "_value": to_column(time)}
    )
    partition_cols = ["_key"]
    if hot:
        seeds = _aggregate_prior_slices(hot.only(keyed_df, "_key"), F.min, "forward")
        keyed_df = union_by_name([_with_hot_key_slices(keyed_df, hot), seeds])
        partition_cols = ["_key", "_slice"]
    tiebreakers = [F.desc_nulls_first(col) for col in ties]
    return _compute_running_aggregate(
        keyed_df, partition_cols, F.min, "forward", tiebreakers, name
    )


def _compute_running_aggregate(
    df: DataFrame,
    partition_cols: Sequence[str],
    extreme: MinMaxAggregate,
    direction: Direction,
    tiebreakers: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add the min or max of ``_value`` over preceding rows; drop seed rows and helper columns."""
    is_seeded = "_slice" in partition_cols
    order_by = [F.asc_nulls_last("_seed")] * is_seeded + [
        _sort_order("_time", direction),
        *tiebreakers,
    ]
    result_df = df.withColumn(
        name, extreme("_value").over(_preceding_window(partition_cols, order_by))
    )
    if is_seeded:
        result_df = result_df.filter("_seed is null")
    return result_df.drop(*partition_cols, "_time", "_value", "_seed")


def _with_hot_key_slices(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Add an hourly ``_slice`` for hot keys. Non-hot keys get null and are not split."""
    slice_expr = F.when(F.isnotnull("_salts"), _time_slice())
    return hot.tagged(df, "_key").withColumn("_slice", slice_expr).drop("_salts")


def _aggregate_prior_slices(
    hot_df: DataFrame, extreme: MinMaxAggregate, direction: Direction
) -> DataFrame:
    """Build a seed row per hot key slice with the min or max of all slices sorted before it."""
    prior_agg = extreme("_value").over(
        _preceding_window(["_key"], [_sort_order("_slice", direction)])
    )
    return (
        hot_df.groupBy("_key", _time_slice().alias("_slice"))
        .agg(_aggregate_value(extreme))
        .withColumns({"_value": prior_agg, "_seed": F.lit(True)})
    )


def _time_slice() -> Column:
    return since_epoch("hour", "_time")


def _aggregate_value(extreme: MinMaxAggregate) -> Column:
    return extreme("_value").alias("_value")


def _sort_order(name: str, direction: Direction) -> Column:
    """Return the sort order for ``direction``, with null times first so they match nothing."""
    return (
        F.asc_nulls_first(name) if direction == "backward" else F.desc_nulls_first(name)
    )


def _preceding_window(
    partition_cols: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
