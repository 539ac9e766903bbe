"""Streaming aggregations of diary slots: daily machine capacity and patient treatment courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelane.functions.rules import flag
from carelane.functions.times import add_days, day_of
from carelane.operators.lookup import get_distinct_keys, semi_join_keys
from carelane.plans.machines import (
    MACHINE_DAY,
    daily_capacity,
    diary_entries,
    filter_patient_slots,
)
from carelane.sources.partitions import month_partition, collect_month_partitions
from carelane.sources.warehouse import Change, Warehouse
from carelane.standards import COURSE_BREAK_DAYS
from carelane.streaming.runner import follow

CAPACITY = "live_machine_capacity"
COURSES = "treatment_courses"

_DIARY = "live_diary_entries"


def follow_capacity(
    appointments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the `CAPACITY` fact table incrementally over all slots received so far."""
    return follow(
        CAPACITY, diary_entries(appointments), warehouse, _update_capacity, every
    )


def follow_courses(
    appointments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each patient's slots into `COURSES`, splitting on gaps of over two weeks."""
    slots_df = filter_patient_slots(appointments).select("r_number", "appt_start")
    return follow(COURSES, slots_df, warehouse, _update_courses, every)


def _update_capacity(batch: DataFrame, change: Change) -> None:
    """Recompute affected machine-days, since a late-arriving marker can shift or close a day."""
    partition_col = month_partition("appt_date")
    new_entries_df = change.append(_DIARY, batch, partition_col)
    if CAPACITY not in change.base:
        change.append(CAPACITY, daily_capacity(new_entries_df), partition_col)
        return
    months = collect_month_partitions(new_entries_df, "appt_date")
    batch_keys_df = get_distinct_keys(new_entries_df, *MACHINE_DAY)
    entries_df = semi_join_keys(change.view.read(_DIARY, months), batch_keys_df)
    existing_df = semi_join_keys(change.base.read(CAPACITY, months), batch_keys_df)
    change.patch(
        CAPACITY,
        daily_capacity(entries_df),
        MACHINE_DAY,
        partition_col,
        removed=existing_df,
    )


def _update_courses(slots: DataFrame, change: Change) -> None:
    """Merge new slots into any existing courses within the gap threshold.

    Slots in the same bucket of `COURSE_BREAK_DAYS` days always belong to one course, so they are
    pre-aggregated into one segment per patient and bucket. This limits skew: even a dummy patient
    has only a few segments per month.
    """
    bucket = F.expr(f"floor(unix_date(date(appt_start)) / {COURSE_BREAK_DAYS})")
    day_offset_expr = f"pmod(unix_date(day), {COURSE_BREAK_DAYS})"
    date_range_expr = "sequence(date(course_start), date(course_end))"
    segments_df = (
        slots.withColumn("day", day_of("appt_start"))
        .groupBy("r_number", bucket.alias("period"))
        .agg(
            F.expr("min(appt_start) as course_start"),
            F.expr("max(appt_start) as course_end"),
            F.expr("count(*) as slots"),
            F.expr(f"bit_or(shiftleft(1, {day_offset_expr})) as attended"),
        )
        .withColumn(
            "dates",
            F.expr(
                f"filter({date_range_expr}, day -> bit_get(attended, {day_offset_expr}) = 1)"
            ),
        )
        .drop("period", "attended")
    )
    partition_col = month_partition("course_end")
    if COURSES not in change.base:
        change.append(COURSES, _merge_course_segments(segments_df), partition_col)
        return
    lookback_months = collect_month_partitions(
        slots, add_days("appt_start", -COURSE_BREAK_DAYS)
    )
    stored_months = change.base.folders(COURSES).values()
    months = {
        month
        for month in stored_months
        if lookback_months and month >= min(lookback_months)
    }
    existing_df = semi_join_keys(
        change.base.read(COURSES, months), get_distinct_keys(slots, "r_number")
    )
    courses_df = _merge_course_segments(
        segments_df.unionByName(existing_df.drop("treatment_days"))
    )
    change.patch(
        COURSES,
        courses_df,
        ["r_number", "course_end"],
        partition_col,
        removed=existing_df,
    )


def _merge_course_segments(segments_df: DataFrame) -> DataFrame:
    patient_window = Window.partitionBy("r_number").orderBy("course_start")
    prev_max_end = F.max("course_end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_course = F.col("course_start") > add_days(prev_max_end, COURSE_BREAK_DAYS)
    return (
        segments_df.withColumn("after_break", flag(is_new_course))
        .withColumn("course", F.sum("after_break").over(patient_window))
        .groupBy("r_number", "course")
        .agg(
            F.expr("min(course_start) as course_start"),
            F.expr("max(course_end) as course_end"),
            F.expr("sum(slots) as slots"),
            F.expr("array_distinct(flatten(collect_list(dates))) as dates"),
        )
        .withColumn("treatment_days", F.size("dates").cast("long"))
        .drop("course")
    )
