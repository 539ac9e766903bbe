"""Clean the radiotherapy staging tables into the events used to build episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.rules import classify, flag, only_if
from carelane.operators.ranking import first_per_key

EPISODE_KEY = ["r_number", "rt_referral_date"]

# SQL predicates for the output of `treatments`.
IS_COMPLETED = "appointment_status_group = 'Completed'"
IS_CANCELLED = "appointment_status_group = 'Cancelled'"
IS_PENDING = "appointment_status_group in ('Open', 'In Progress')"

_IS_TASK_COMPLETED = "booking_status = 'Completed'"

# Case-insensitive patterns for free-text treatment statuses; the first matching group wins.
_STATUS_PATTERNS = {
    "Cancelled": ("%cancel%",),
    "Completed": ("completed%", "manually completed%"),
    "In Progress": ("partially completed%",),
    "Open": ("%open%",),
}


def referrals(staging_df: DataFrame) -> DataFrame:
    """Deduplicate dated referrals by patient and time, keeping the first row in sort order."""
    dated_referrals = staging_df.filter("rt_referral_date is not null")
    sort_columns = ["nhs_number", "oncologist", "activity_name", "diagnosis_icd10"]
    return first_per_key(dated_referrals, EPISODE_KEY, sort_columns).drop(
        "activity_name"
    )


def bookings(staging_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate booking tasks per patient: earliest completion and minimum ``rcr_category``."""
    category_lookup = categories.withColumnRenamed("raw_activity_name", "activity_name")
    first_completion = F.min(only_if(_IS_TASK_COMPLETED, "booking_completed_date"))
    return (
        staging_df.join(category_lookup, "activity_name", "left")
        .groupBy("r_number", "nhs_number")
        .agg(
            first_completion.alias("booking_completed_date"),
            flag(F.isnotnull(first_completion)).alias("has_valid_booking_timestamp"),
            F.max(flag(_IS_TASK_COMPLETED)).alias("booking_completed_flag"),
            F.min("rcr_category").alias("rcr_category"),
        )
    )


def completed_tasks(staging_df: DataFrame) -> DataFrame:
    """Return completed booking tasks, defaulting a null due date to the completion date."""
    due_date = F.coalesce("booking_due_date", "booking_completed_date")
    return staging_df.filter(_IS_TASK_COMPLETED).withColumn("due_date", due_date)


def ecads(staging_df: DataFrame) -> DataFrame:
    """Return non-null earliest clinically appropriate dates (ECADs) not marked ``Cancelled``.

    The match is case-sensitive: rows with the upper-case ``CANCELLED`` written by loads are kept.
    """
    is_valid = "ecad is not null and appointment_status is distinct from 'Cancelled'"
    return staging_df.filter(is_valid).withColumnRenamed("ecad", "ecad_date")


def scans(staging_df: DataFrame) -> DataFrame:
    """Return dated CT planning scans whose status contains ``completed``, ignoring case."""
    return staging_df.filter(
        "ct_date is not null and appointment_status ilike '%completed%'"
    ).select(
        "activity_instance_id",
        "nhs_number",
        "r_number",
        "ct_date",
        "appointment_status",
        "resource_name",
        "oncologist",
    )


def treatments(staging_df: DataFrame) -> DataFrame:
    """Return dated treatment appointments, with each status mapped to one of five groups."""
    status_rules = {
        group: " or ".join(
            f"appointment_status ilike '{pattern}'" for pattern in patterns
        )
        for group, patterns in _STATUS_PATTERNS.items()
    }
    return staging_df.filter("first_treat_date is not null").select(
        "activity_instance_id",
        "nhs_number",
        "r_number",
        "first_treat_date",
        "appointment_status",
        "resource_name",
        "treat_activity_name",
        "oncologist",
        "activity_note",
        classify(status_rules, "Other").alias("appointment_status_group"),
    )


def treatment_summary(events: DataFrame, clock: RunClock) -> DataFrame:
    """Flag whether each patient has completed, upcoming (from today) or cancelled treatments."""
    is_upcoming = F.expr(IS_PENDING) & (F.col("first_treat_date") >= clock.midnight())
    return events.groupBy("r_number").agg(
        F.max(flag(IS_COMPLETED)).alias("has_completed"),
        F.max(flag(is_upcoming)).alias("has_active_booking"),
        F.max(flag(IS_CANCELLED)).alias("has_cancelled"),
        F.min(only_if(IS_COMPLETED, "first_treat_date")).alias(
            "first_completed_treat_date"
        ),
    )
