"""Reports on the oncology pathways and clinics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.text import strip
from carelane.functions.times import month_start
from carelane.operators.ranking import first_per_key
from carelane.operators.reshape import union_by_name, cube_with_totals
from carelane.plans.oncology_legacy import IS_REPORTED, with_legacy_rules

# Maps each headline count to (flag column to count, days column to average, alias for the mean).
_HEADLINE_METRICS = {
    "waiting": ("active_referral_flag", "current_wait_days", "mean_current_wait"),
    "recent_bookings": (
        "last_30_day_booking_flag",
        "days_received_to_triage",
        "mean_days_to_triage",
    ),
    "recent_clinics": (
        "last_30_day_clinic_flag",
        "days_to_clinic",
        "mean_days_to_clinic",
    ),
    "future_clinics": (
        "future_operational_clinic_flag",
        "future_booked_wait_days",
        "mean_future_wait",
    ),
}


def waiting_list_profile(pathways: DataFrame) -> DataFrame:
    """Count the patients still to be seen, by speciality and weeks waited."""
    patient_count = F.expr("unbooked + booked")
    speciality_total = F.sum(patient_count).over(
        Window.partitionBy("speciality_referred")
    )
    return (
        pathways.filter(
            "active_referral_flag = 1 or future_operational_clinic_flag = 1"
        )
        .groupBy("speciality_referred", "wait_week_bucket", "wait_week_bucket_sort")
        .agg(
            F.expr("sum(active_referral_flag) as unbooked"),
            F.expr("sum(future_operational_clinic_flag) as booked"),
            F.expr("count_if(clinic_rag = 'RED') as red"),
            F.expr("max(operational_wait_days) as longest_wait_days"),
        )
        .withColumn("share", patient_count / speciality_total)
    )


def weekly_flow(pathways: DataFrame) -> DataFrame:
    """Count referrals, bookings, first clinics and the running queue per speciality and week."""
    week_cols = ["referral_week", "booking_week_commencing", "clinic_week_commencing"]
    running_window = Window.partitionBy("speciality_referred").orderBy(
        "week_commencing"
    )
    referrals, bookings, clinics = (
        F.expr(f"count_if(stage = '{week_col}')") for week_col in week_cols
    )
    return (
        pathways.filter("include_in_operational_reporting_flag = 1")
        .unpivot(
            ["speciality_referred", "days_to_clinic"],
            week_cols,
            "stage",
            "week_commencing",
        )
        .filter("week_commencing is not null")
        .groupBy("speciality_referred", "week_commencing")
        .agg(
            referrals.alias("referrals"),
            bookings.alias("bookings"),
            clinics.alias("clinics"),
            F.sum(referrals - clinics).over(running_window).alias("queue"),
            F.expr(
                f"avg(days_to_clinic) filter (where stage = '{week_cols[-1]}')"
            ).alias("mean_days_to_clinic"),
        )
    )


def headline_figures(pathways: DataFrame) -> DataFrame:
    """Return headline patient counts and mean waiting times, per oncologist and overall."""
    measures = []
    for name, (flag_col, days_col, mean_alias) in _HEADLINE_METRICS.items():
        measures.append(F.expr(f"count_if({flag_col} = 1) as {name}"))
        measures.append(
            F.expr(f"avg({days_col}) filter (where {flag_col} = 1) as {mean_alias}")
        )
    summary = cube_with_totals(pathways, ["oncologist"], *measures)
    return summary.select("is_total", *summary.drop("is_total").columns)


def rule_change_impact(pathways: DataFrame, clock: RunClock) -> DataFrame:
    """Count patient group transitions from the legacy rules to the current rules.

    The legacy rules are applied to the same rows, which avoids joining the two versions.
    """
    current = pathways.withColumnsRenamed(
        {
            "patient_group": "current_group",
            "active_referral_flag": "current_active",
            "wait_week_bucket": "current_bucket",
        }
    )
    return (
        with_legacy_rules(current, clock)
        .withColumn("kept", F.expr(IS_REPORTED))
        .groupBy(
            F.expr("if(kept, patient_group, 'Dropped') as legacy_group"),
            "current_group",
        )
        .agg(
            F.expr("count(*) as patients"),
            F.expr(
                "count_if(kept and active_referral_flag != current_active) as active_changed"
            ),
            F.expr(
                "count_if(kept and wait_week_bucket != current_bucket) as bucket_changed"
            ),
        )
    )


def non_attendance(clinic: DataFrame) -> DataFrame:
    """Count missed clinic appointments per speciality and month, using the last-loaded outcomes."""
    outcomes = clinic.filter(
        "record_source = 'Appointment' and appointment_date is not null"
    )
    latest_outcomes = first_per_key(
        outcomes,
        ["pas_number", "nhs_number", "appointment_date"],
        [F.desc("load_timestamp"), "appointment_attended", "ref_to_local_code"],
    )
    attendance_code = F.upper(strip("appointment_attended"))
    return (
        latest_outcomes.groupBy(
            F.col("ref_to_local_code").alias("clinic_speciality"),
            month_start("appointment_date").alias("clinic_month"),
        )
        .agg(
            F.expr("count(*) as appointments"),
            F.count_if(attendance_code == "Y").alias("attended"),
            F.count_if(attendance_code == "N").alias("missed"),
        )
        .withColumn("missed_rate", F.expr("try_divide(missed, attended + missed)"))
    )


def cohort_funnel(
    pathways: DataFrame, episodes: DataFrame, clock: RunClock
) -> DataFrame:
    """Count the patients who reach each pathway stage, by referral month and speciality.

    Each episode carries the timestamp and speciality of its oncology referral, and that timestamp
    plus the NHS number identifies the referral, so both inputs can be aggregated without a join.
    """
    cohort_cols = ["referral_month", "speciality_referred"]
    oncology_counts = pathways.groupBy(*cohort_cols).agg(
        F.expr("count(*) as patients"),
        F.expr("count(first_booking_date) as clinic_booked"),
        F.count_if(F.col("first_clinic_date") <= clock.midnight()).alias(
            "clinic_reached"
        ),
    )
    rt_counts = (
        episodes.filter("oncology_referral_date is not null")
        .withColumn("referral_month", month_start("oncology_referral_date"))
        .groupBy(*cohort_cols, "nhs_number", "oncology_referral_date")
        .agg(
            F.expr("1 as rt_referred"),
            F.expr("max(has_ct_flag) as scanned"),
            F.expr("max(has_completed) as treated"),
            F.expr("count(*) as episodes"),
        )
    )
    combined = union_by_name(
        [oncology_counts, rt_counts.drop("nhs_number", "oncology_referral_date")]
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.drop(*cohort_cols).columns
    )
    funnel = combined.groupBy(*cohort_cols).agg(*totals)
    return funnel.withColumn("treated_share", F.expr("treated / patients"))
