"""Reports on radiotherapy episodes and pathways.

Reports that count pathways weight each row by its ``copies`` column. This avoids a many-to-many
join between episodes and bookings when many patients share an ID.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.rules import only_if
from carelane.functions.times import (
    MICROS_PER_DAY,
    calendar_days,
    elapsed,
    elapsed_days,
    month_start,
)
from carelane.operators.ranking import first_per_key, top_n_per_key
from carelane.operators.reshape import cube_with_totals
from carelane.plans.rt_events import EPISODE_KEY
from carelane.plans.rt_pathway import filter_reportable
from carelane.standards import (
    ONCOLOGY_REFERRAL_STANDARD_DAYS,
    RT_REFERRAL_STANDARD_DAYS,
)

_BANDS = {
    "within_target": "Within Target",
    "minor_breach": "Minor Breach",
    "major_breach": "Major Breach",
    "no_ecad": "No ECAD",
}

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def monthly_compliance(pathways: DataFrame) -> DataFrame:
    """Report treated pathways' monthly 31- and 62-day compliance, by tumour group and overall."""
    treated = pathways.filter("treated_flag = 1")
    group_keys = ["treat_month", "tumour_group"]
    return (
        treated.withColumn("treat_month", month_start("first_completed_treat_date"))
        .groupingSets([group_keys, group_keys[:1]], *group_keys)
        .agg(
            F.expr("sum(copies) as treated"),
            F.expr("sum(copies * cwt_31_day_flag) as within_31"),
            F.expr("sum(copies * valid_clinical_delay_flag) as clinical_delays"),
            _count_pathways_if("oncology_referral_date is not null", "linked"),
            F.expr("sum(copies * cwt_62_day_flag) as within_62"),
        )
        .withColumn("rate_31", F.expr("within_31 / treated"))
        .withColumn("rate_62", F.try_divide("within_62", "linked"))
    )


def category_performance(pathways: DataFrame) -> DataFrame:
    """Compare weekly treatment starts with RCR category targets, with a rolling four-week rate."""
    four_week_window = (
        Window.partitionBy("rcr_category")
        .orderBy(F.unix_date("treat_week_commencing"))
        .rangeBetween(-21, Window.currentRow)
    )
    rate = F.sum("within_target").over(four_week_window) / F.sum("treated").over(
        four_week_window
    )
    return (
        pathways.filter("treated_flag = 1")
        .groupBy("rcr_category", "treat_week_commencing")
        .agg(
            F.expr("sum(copies) as treated"),
            *(
                _count_pathways_if(f"rcr_performance_band = '{band}'", name)
                for name, band in _BANDS.items()
            ),
            F.expr("max(rcr_breach_days) as worst_breach_days"),
        )
        .withColumn("rate_4_weeks", rate)
    )


def breach_worklist(pathways: DataFrame, limit: int = 10) -> DataFrame:
    """Return the booked but untreated episodes with the fewest days to breach, per oncologist."""
    output_columns = [
        *EPISODE_KEY,
        "rcr_category",
        "next_treatment_date",
        "days_to_rcr_breach",
        "days_to_62_breach",
        "operational_risk_group",
        "booking_rag_status",
    ]
    candidates = pathways.filter(
        "is_active_pathway = 1 and days_to_rcr_breach is not null"
    )
    episodes = first_per_key(
        candidates, EPISODE_KEY, ["days_to_rcr_breach", "rcr_category"]
    )
    urgency_order = ["days_to_rcr_breach", "rt_referral_date", "r_number"]
    ranked = top_n_per_key(episodes, ["oncologist"], urgency_order, limit, "position")
    return ranked.select("oncologist", "position", *output_columns)


def waiting_list_history(
    episodes: DataFrame, clock: RunClock, weeks: int = 52
) -> DataFrame:
    """Report waiting list size and age at the start of each of the last ``weeks`` Mondays.

    Each episode is exploded into rows only for the Mondays on which it was waiting.
    """
    last_monday = clock.today - timedelta(clock.today.weekday())
    first_monday = last_monday - timedelta(weeks=weeks - 1)
    wait_intervals = filter_reportable(episodes).selectExpr(
        "tumour_group",
        "date(rt_referral_date - interval 1 microsecond) + 1 as first_midnight",
        f"greatest(next_day(date(rt_referral_date), 'Monday'), date '{first_monday}') as first",
        f"least(date(first_completed_treat_date), date '{last_monday}') as last",
    )
    mondays_sql = "explode(if(first <= last, sequence(unix_date(first), unix_date(last), 7), null))"
    wait_days = calendar_days("first_midnight", "census_date")
    return (
        wait_intervals.withColumn("census_date", F.expr(mondays_sql))
        .withColumn("census_date", F.date_from_unix_date("census_date"))
        .groupBy("census_date", "tumour_group")
        .agg(
            F.expr("count(*) as waiting"),
            F.count_if(wait_days > RT_REFERRAL_STANDARD_DAYS).alias("over_31_days"),
            F.count_if(wait_days > ONCOLOGY_REFERRAL_STANDARD_DAYS).alias(
                "over_62_days"
            ),
            F.max(wait_days).alias("longest_wait_days"),
        )
    )


def weekly_activity(pathways: DataFrame) -> DataFrame:
    """Count referrals, planning scans and treatment starts by tumour group and week."""
    week_columns = {
        "referrals": "rt_week_commencing",
        "scans": "ct_week_commencing",
        "treatment_starts": "treat_week_commencing",
    }
    return (
        filter_reportable(pathways)
        .unpivot(
            ["tumour_group", "copies"],
            list(week_columns.values()),
            "stage",
            "week_commencing",
        )
        .filter("week_commencing is not null")
        .groupBy("tumour_group", "week_commencing")
        .agg(
            *(
                _count_pathways_if(f"stage = '{col}'", name)
                for name, col in week_columns.items()
            )
        )
    )


def wait_percentiles(episodes: DataFrame) -> DataFrame:
    """Estimate percentiles of days from referral to treatment, by tumour group and overall."""
    wait = (
        elapsed("microsecond", "rt_referral_date", "first_completed_treat_date")
        / MICROS_PER_DAY
    )
    waits = episodes.filter("has_completed = 1").select(
        "tumour_group", wait.alias("wait")
    )
    quantiles = F.percentile_approx("wait", [0.5, 0.9, 0.95], _QUANTILE_ACCURACY)
    return cube_with_totals(
        waits,
        ["tumour_group"],
        F.expr("count(wait) as episodes"),
        *(quantiles[index].alias(f"p{p}_days") for index, p in enumerate((50, 90, 95))),
    ).drop("is_total")


def time_to_treatment_curve(episodes: DataFrame, clock: RunClock) -> DataFrame:
    """Estimate the cumulative share treated by tumour group and days waited, using Kaplan-Meier.

    Counting only treated patients understates waits when the waiting list is growing. Instead,
    every episode, booked or not, stays in the risk set until its treatment or today. An episode
    that closes untreated is censored at the patient's next referral or, if all its appointments
    are cancelled, at the first cancelled appointment.
    """
    today = clock.midnight()
    is_treated = F.col("first_completed_treat_date") <= today
    cancelled_date = only_if(
        "has_completed = 0 and has_active_booking = 0", "first_cancelled_date"
    )
    end_date = F.least(
        "first_completed_treat_date", today, "next_rt_referral_date", cancelled_date
    )
    wait_days = elapsed_days("rt_referral_date", end_date)
    group_window = Window.partitionBy("tumour_group")
    share_untreated = F.product(F.expr("1 - treated / waiting")).over(
        group_window.orderBy("day")
    )
    return (
        episodes.filter(F.col("rt_referral_date") <= today)
        .withColumn("day", wait_days)
        .groupBy("tumour_group", "day")
        .agg(
            F.sum(F.count("*"))
            .over(group_window.orderBy(F.desc("day")))
            .alias("waiting"),
            F.count_if(is_treated).alias("treated"),
        )
        .withColumn("share_treated", 1 - share_untreated)
    )


def _count_pathways_if(condition: str, alias: str) -> Column:
    return F.expr(f"sum(if({condition}, copies, 0)) as {alias}")
