"""Forecast weekly radiotherapy referrals from a recent level and a damped linear trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.functions.times import calendar_days
from carelane.plans.rt_events import EPISODE_KEY

_LEVEL_WEEKS = 12
_TREND_WEEKS = 26
_TREND_DAMPING = 0.8


def build_weekly_forecast(
    staging_df: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    """Return forecast and actual weekly counts for each referral type over ``weeks`` weeks.

    The model is fitted only on weeks before ``first_monday``. Level and slope are both weighted
    sums of the weekly counts, so weeks without referrals count as zero and need no gap filling.
    """
    weekly_counts = (
        staging_df.dropna(subset=EPISODE_KEY)
        .groupBy(*EPISODE_KEY)
        .agg(F.expr("min(activity_name) as activity_name"))
        .withColumn(
            "week", F.floor(calendar_days(F.lit(first_monday), "rt_referral_date") / 7)
        )
        .groupBy("activity_name", "week")
        .count()
    )
    level_centre = -(_LEVEL_WEEKS + 1) / 2
    trend_centre = -(_TREND_WEEKS + 1) / 2
    sum_of_squares = sum((week - trend_centre) ** 2 for week in range(-_TREND_WEEKS, 0))
    week, count = F.col("week"), F.col("count")

    def sum_over_weeks(first_week: int, last_week: int, value: Column) -> Column:
        return F.sum(F.when(week.between(first_week, last_week), value).otherwise(0))

    fitted_df = weekly_counts.groupBy("activity_name").agg(
        (F.min(week) < 0).alias("known"),
        (sum_over_weeks(-_LEVEL_WEEKS, -1, count) / _LEVEL_WEEKS).alias("level"),
        (
            sum_over_weeks(-_TREND_WEEKS, -1, (week - trend_centre) * count)
            / sum_of_squares
        ).alias("slope"),
        F.array(
            *(sum_over_weeks(offset, offset, count) for offset in range(weeks))
        ).alias("actuals"),
    )
    trend = _TREND_DAMPING * F.col("slope") * (week - level_centre)
    return (
        fitted_df.filter("known")
        .select("*", F.posexplode("actuals").alias("week", "actual"))
        .select(
            "activity_name",
            F.expr(f"date '{first_monday}' + 7 * week as week_commencing"),
            "actual",
            F.greatest(F.col("level") + trend, F.lit(0.0)).alias("forecast"),
        )
    )
