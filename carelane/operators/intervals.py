"""Range joins between timestamped events and half-open intervals ``[start, end)`` on a join key.

A null end means that the interval is still open. Intervals with the same key may overlap.

Non-hot keys have few rows, so their events and intervals are compared directly. That would be
quadratic for hot keys, so time is instead indexed by a segment tree with one-minute leaves,
whose nodes are called *cells*. An event falls in one cell per level. An interval decomposes into
*tiles*: at most two cells per level, plus the partial minutes at its two boundaries. One side is
pre-aggregated per cell and equi-joined to the other, so the work is linear in the row count and
is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column
from carelane.functions.times import add_days, since_epoch
from carelane.operators.hot_keys import HotKeys
from carelane.operators.reshape import repartition_across_cores, union_by_name
from carelane.operators.timeline import MinMaxAggregate

# ``pair_limit`` values for hot key detection: the maximum intervals per key to compare directly.
MAX_AGGREGATED_INTERVALS = 200
MAX_SEARCHED_INTERVALS = 32

# Cells use binary heap numbering. The leaves span 127 years from 1970; out-of-range times are
# clamped. A negated leaf is a boundary minute, whose events are still compared by exact timestamp.
_LEVELS = 26
_LEAVES = 1 << _LEVELS

# Cells up to this index span more than ten days, so a large number of intervals can share one.
_WIDE_CELLS = (1 << 13) - 1

_CELLS_OF_INSTANT = "array(-_leaf, {})".format(
    ", ".join(f"shiftright(_leaf, {level})" for level in range(_LEVELS))
)
# Walk up the tree from both endpoints, emitting each one's inner sibling while a gap remains.
_CELLS_OF_INTERVAL = f"""
    array_compact(concat(
        array(-_first, if(_last > _first and _last < {2 * _LEAVES}, -_last, null)),
        flatten(transform(sequence(0, {_LEVELS - 1}), level -> if(
            shiftright(_last, level) - shiftright(_first, level) > 1,
            array(
                if(bit_get(_first, level) = 0, shiftright(_first, level) + 1, null),
                if(bit_get(_last, level) = 1, shiftright(_last, level) - 1, null)),
            array())))))
"""


@dataclass(frozen=True)
class EventSource:
    """Timestamped events and the aggregations to compute over them for each interval.

    ``measures`` maps each output column to ``F.min`` or ``F.max`` and the expression to aggregate.
    Events up to ``lookback_days`` before the start of an interval are also included.
    """

    rows: DataFrame
    time: str
    measures: Mapping[str, tuple[MinMaxAggregate, Expression]]
    lookback_days: int = 0


def aggregate_in_intervals(
    intervals: DataFrame,
    sources: Sequence[EventSource],
    *,
    key: str,
    start: str,
    end: str,
    hot: HotKeys,
) -> DataFrame:
    """Add every source's measures to each interval, with nulls where no event matches.

    All sources share a single join. Rows in ``intervals`` must be distinct and have a non-null
    start. Null keys and null event times never match.
    """
    events = union_by_name(_select_measures(source, key) for source in sources).filter(
        "_time is not null"
    )
    agg_exprs = [
        agg_func(name).alias(name)
        for source in sources
        for name, (agg_func, _) in source.measures.items()
    ]
    in_interval = F.expr(
        f"`{key}` = _key and `{start}` <= _started_by and (`{end}` is null or _time < `{end}`)"
    )

    def build_plan(
        hot_keys: HotKeys, intervals_df: DataFrame, events_df: DataFrame
    ) -> DataFrame:
        events_df = events_df.withColumnRenamed(key, "_key")
        condition = in_interval
        if hot_keys:
            lookbacks = sorted({source.lookback_days for source in sources})
            intervals_df = _build_salted_tiles(
                hot_keys.tagged(intervals_df, key), start, end, lookbacks
            )
            events_df = _aggregate_salted_cells(
                hot_keys.tagged(events_df, "_key"), agg_exprs
            )
            condition &= F.expr(
                "_tile = _cell and _tile_lookback = _lookback and _tile_salt = _salt"
            )
        else:
            # The groupBy reuses the sort-merge join's shuffle, so a broadcast would save nothing.
            events_df = events_df.hint("merge")
        return (
            intervals_df.join(events_df, condition, "left")
            .groupBy(*intervals.columns)
            .agg(*agg_exprs)
        )

    return hot.route(key, [intervals, events], build_plan)


def join_latest_containing_interval(
    points: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    time: str,
    start: str,
    end: str,
    hot: HotKeys,
) -> DataFrame:
    """Left join each point to the latest-starting interval that contains its timestamp.

    Unmatched points get nulls for the interval columns. Null keys and times never match.
    """
    interval_cols = [
        start,
        *(name for name in intervals.columns if name not in (key, start)),
    ]

    def contains_point(interval: Column) -> Column:
        ts = to_column(time)
        return (interval[start] <= ts) & (
            F.isnull(interval[end]) | (ts < interval[end])
        )

    def build_plan(
        hot_keys: HotKeys, points_df: DataFrame, intervals_df: DataFrame
    ) -> DataFrame:
        intervals_df = intervals_df.withColumn("_held_by", F.struct(*interval_cols))
        if not hot_keys:
            per_key = intervals_df.groupBy(key).agg(
                F.collect_list("_held_by").alias("_held_by")
            )
            latest = F.array_max(F.filter("_held_by", contains_point))
            return points_df.join(per_key, key, "left").withColumn("_held_by", latest)
        latest = F.max("_held_by").alias("_held_by")
        per_cell = (
            _explode_to_tiles(intervals_df, start, end)
            .withColumnRenamed("_tile", "_cell")
            .groupBy(key, "_cell", F.when(F.expr("_cell < 0"), F.struct(start, end)))
            .agg(latest)
        )
        per_timestamp = (
            _explode_to_cells(points_df.select(key, time).distinct(), time)
            .join(per_cell, [key, "_cell"])
            .filter(contains_point(to_column("_held_by")))
            .groupBy(key, time)
            .agg(latest)
        )
        return points_df.join(per_timestamp, [key, time], "left")

    joined_df = hot.route(
        key, [points, intervals.filter(F.isnotnull(start))], build_plan
    )
    return joined_df.select(*points.columns, "_held_by.*")


def _select_measures(source: EventSource, key: str) -> DataFrame:
    columns = {
        "_time": to_column(source.time),
        "_lookback": F.lit(source.lookback_days),
        "_started_by": add_days(source.time, source.lookback_days),
        **{name: to_column(value) for name, (_, value) in source.measures.items()},
    }
    return source.rows.select(key, *columns.values()).toDF(key, *columns)


def _aggregate_salted_cells(
    events: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate per cell (per timestamp in boundary minutes) and replicate wide cells per salt."""
    group_cols = ["_key", "_salts", "_lookback"]
    per_timestamp = events.groupBy(*group_cols, "_time", "_started_by").agg(*agg_exprs)
    salts = f"sequence(0, if(_cell between 1 and {_WIDE_CELLS}, _salts - 1, 0))"
    return (
        _explode_to_cells(per_timestamp, "_time")
        .groupBy(*group_cols, "_cell", F.expr("if(_cell < 0, _time, null)"))
        .agg(
            F.expr("min(_time) as _time"),
            F.expr("min(_started_by) as _started_by"),
            *agg_exprs,
        )
        .withColumn("_salt", F.explode(F.expr(salts)))
        .drop("_salts")
    )


def _build_salted_tiles(
    intervals: DataFrame, start: str, end: str, lookbacks: list[int]
) -> DataFrame:
    """Explode each interval into tiles per lookback period, adding a join salt for wide cells."""
    lookback_df = intervals.withColumn("_tile_lookback", F.explode(F.lit(lookbacks)))
    tiles = _explode_to_tiles(
        lookback_df, f"`{start}` - make_dt_interval(_tile_lookback)", end
    )
    salt = f"if(_tile between 1 and {_WIDE_CELLS}, pmod(hash(`{start}`), _salts), 0)"
    return tiles.withColumn("_tile_salt", F.expr(salt))


def _leaf_index(time: Expression) -> Column:
    minute = F.least(
        F.greatest(since_epoch("minute", time), F.lit(0)), F.lit(_LEAVES - 1)
    )
    return (minute + _LEAVES).cast("int")


def _explode_to_cells(df: DataFrame, time: str) -> DataFrame:
    """Explode each row into one row per ``_cell`` that contains its timestamp."""
    indexed_df = repartition_across_cores(df, time).withColumn(
        "_leaf", _leaf_index(time)
    )
    return indexed_df.withColumn("_cell", F.explode(F.expr(_CELLS_OF_INSTANT))).drop(
        "_leaf"
    )


def _explode_to_tiles(intervals: DataFrame, start: Expression, end: str) -> DataFrame:
    """Explode each interval into one row per ``_tile`` in its segment tree decomposition."""
    last_leaf = F.when(F.isnull(end), 2 * _LEAVES).otherwise(_leaf_index(end))
    indexed_df = intervals.withColumns(
        {"_first": _leaf_index(start), "_last": last_leaf}
    )
    return indexed_df.withColumn("_tile", F.explode(F.expr(_CELLS_OF_INTERVAL))).drop(
        "_first", "_last"
    )
