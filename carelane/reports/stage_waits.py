"""Waiting time statistics for each pathway stage.

A pathway pairs an episode with one of its patient's booking summaries. An ID shared by many
patients has many of both, so the pairs are counted without materialising the many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.times import MICROS_PER_DAY, since_epoch
from carelane.operators.hot_keys import salted_left_join
from carelane.operators.reshape import union_by_name
from carelane.plans.rt_events import EPISODE_KEY
from carelane.plans.rt_pathway import filter_reportable
from carelane.session import materialize

STAGES = [
    "days_oncology_to_booking",
    "days_oncology_booking_to_oncology_clinic",
    "days_clinic_to_rt",
    "days_rt_to_booking",
    "days_booking_to_ct",
    "days_ct_to_treat",
]


def stage_waits(pathways: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the count, mean, exact quantiles and maximum of waits by tumour group and stage.

    Each row of ``pathways`` is weighted by ``copies``. If the two booking-dependent stages are
    missing, they are computed from the ``bookings`` summaries. Quantiles come from a histogram of
    whole days, whose size does not grow with the number of patients.
    """
    available_stages = [stage for stage in STAGES if stage in pathways.columns]
    df = filter_reportable(pathways).select(
        *EPISODE_KEY, "ct_date", "tumour_group", "copies", *available_stages
    )
    wait_dfs = []
    if available_stages != STAGES:
        df = materialize(df, "stages")
        wait_dfs.append(_booking_waits(df, bookings))
    wait_dfs.append(
        df.unpivot(["tumour_group", "copies"], available_stages, "stage", "days")
    )
    histogram = (
        union_by_name(wait_dfs)
        .filter("days >= 0 and copies > 0")
        .groupBy("tumour_group", "stage", "days")
        .agg(F.expr("sum(copies) as count"))
    )
    return histogram.groupBy("tumour_group", "stage").agg(
        F.expr("sum(count) as pathways"),
        F.expr("sum(double(days) * count) / sum(count) as mean_days"),
        F.expr("percentile(days, 0.5, count) as median_days"),
        F.expr("percentile(days, 0.9, count) as p90_days"),
        F.expr("max(days) as max_days"),
    )


def _booking_waits(pathways: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count episode-booking pairs by the number of whole ``days`` between them.

    Each episode is joined to its patient's daily booking counts, so the fan-out is bounded by the
    number of calendar days. Bookings with an earlier time of day than the episode are one whole
    day closer; a running sum within each day counts them.
    """
    episodes = pathways.select(*EPISODE_KEY, "ct_date", "tumour_group").distinct()
    episode_counts = _count_by_stage_axis(
        episodes, "rt_referral_date", "ct_date", "tumour_group"
    )
    date_col = "booking_completed_date"
    booking_counts = _count_by_stage_axis(
        bookings, date_col, date_col
    ).withColumnRenamed("count", "bookings")
    daily_counts = booking_counts.groupBy("axis", "day").agg(
        F.expr("sum(bookings) as that_day")
    )
    episode_counts = materialize(
        episode_counts.withColumnRenamed("day", "start_day"), "starts"
    )
    joined = salted_left_join(episode_counts, daily_counts, "axis", "clock").filter(
        "day >= start_day"
    )

    day_window = Window.partitionBy("axis", "day").orderBy(
        "clock", F.asc_nulls_first("bookings")
    )
    earlier_count = F.sum("bookings").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stack_sql = """stack(2,
        int(day - start_day), count * (that_day - earlier),
        int(day - start_day - 1), count * earlier) as (days, copies)"""
    return (
        union_by_name([joined, booking_counts])
        .withColumn("earlier", F.zeroifnull(earlier_count))
        .filter("bookings is null")
        .selectExpr("tumour_group", "axis.stage", stack_sql)
    )


def _count_by_stage_axis(
    df: DataFrame, forward_col: str, reverse_col: str, *group_keys: str
) -> DataFrame:
    """Count rows by ``axis`` (a struct of stage and patient ID), ``day`` and time of day.

    Timestamps are negated for the booking-to-CT stage, so that both stages end at the booking.
    """
    stage_times = {
        "days_rt_to_booking": since_epoch("microsecond", forward_col),
        "days_booking_to_ct": -since_epoch("microsecond", reverse_col),
    }
    return (
        df.withColumns(stage_times)
        .unpivot(["r_number", *group_keys], list(stage_times), "stage", "time")
        .filter("r_number is not null and time is not null")
        .withColumn("clock", F.expr(f"pmod(time, {MICROS_PER_DAY})"))
        .withColumn("day", F.expr(f"(time - clock) div {MICROS_PER_DAY}"))
        .groupBy(
            F.struct("stage", "r_number").alias("axis"), "day", "clock", *group_keys
        )
        .count()
    )
