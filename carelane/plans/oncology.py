"""The oncology pathway: each patient's waiting time from referral to first clinic appointment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane import standards
from carelane.clock import RunClock
from carelane.functions.rules import bucketize, classify, flag, only_if
from carelane.functions.text import blank_to_null, remove_id_spaces
from carelane.functions.times import calendar_days, month_start, since_epoch, week_start
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.ranking import first_per_key
from carelane.operators.reshape import distinct_concat
from carelane.operators.timeline import asof_join

PATHWAY_COLUMNS = """
    nhs_number r_number oncologist speciality_referred no_opa referral_source clinic_type
    clinic_speciality referral_date date_received first_booking_date first_clinic_date
    appointment_attendance_status referral_month referral_week days_referral_to_received
    days_received_to_triage days_triage_to_clinic days_to_clinic current_wait_days load_timestamp
    include_in_operational_reporting_flag external_provider_flag deferred_followup_flag
    operational_clinic_wait_flag active_referral_flag completed_operational_clinic_flag
    future_operational_clinic_flag operational_wait_days future_booked_wait_days patient_group
    patient_group_sort clinic_rag last_30_day_booking_flag last_30_day_clinic_flag
    booking_week_commencing clinic_week_commencing wait_week_bucket wait_week_bucket_sort
""".split()

IS_EXTERNAL = f"referral_source in {standards.EXTERNAL_PROVIDERS}"

_LAST_WAIT_WEEK = 8


def referrals(intake: DataFrame) -> DataFrame:
    """Consolidate intake rows into one per ``r_number``, aggregating each column independently."""

    def build_max_aggs(*names: str) -> list[Column]:
        return [F.expr(f"max({name}) as {name}") for name in names]

    consolidated = intake.groupBy("r_number").agg(
        *build_max_aggs(
            "source_id", "nhs_number", "patient_name", "speciality_referred"
        ),
        *build_max_aggs("oncologist", "referral_source"),
        *(
            F.expr(f"min({name}) as {name}")
            for name in ("date_referred", "date_received")
        ),
        *build_max_aggs("date_triaged", "clinic_date", "clinic_type"),
        F.max(blank_to_null("no_opa")).alias("no_opa"),
        distinct_concat("delay_reason", ";").alias("delay_reason"),
    )
    return consolidated.select("source_id", *consolidated.drop("source_id").columns)


def clinic_events(clinic: DataFrame) -> DataFrame:
    """Return each patient's first booking and first clinic, with that clinic's latest outcome."""
    patient_keys = ["pas_number", "nhs_number"]
    visit_keys = [*patient_keys, "first_clinic_date"]
    outcome_columns = ["appointment_attended", "appointment_attendance_status"]
    bookings = (
        clinic.filter("record_source = 'Booking'")
        .groupBy(*patient_keys)
        .agg(
            F.min("booking_date").alias("first_booking_date"),
            F.min("appointment_date").alias("first_clinic_date"),
            F.max("ref_to_local_code").alias("clinic_speciality"),
        )
    )
    appointments = clinic.filter("record_source = 'Appointment'")
    appointments = appointments.withColumnRenamed(
        "appointment_date", "first_clinic_date"
    )
    latest_outcomes = first_per_key(
        appointments, visit_keys, [F.desc("load_timestamp"), *outcome_columns]
    )
    return bookings.join(latest_outcomes, visit_keys, "left").select(
        *bookings.columns, *outcome_columns
    )


def dated_referrals(intake: DataFrame) -> DataFrame:
    """Return the `referrals` with a non-null ``referral_date``; only these start a pathway."""
    consolidated = referrals(intake).withColumnRenamed("date_referred", "referral_date")
    return consolidated.filter("referral_date is not null")


def first_clinics(intake: DataFrame, clinic: DataFrame) -> DataFrame:
    """As-of join each dated referral to the first clinic booking made at or after it.

    The clinic system formats NHS numbers with spaces, so spaces are removed from the join key.
    """
    join_key = remove_id_spaces("nhs_number")
    column_mapping = {
        "booking_date": "first_booking_date",
        "appointment_date": "first_clinic_date",
        "ref_to_local_code": "clinic_speciality",
    }
    return asof_join(
        dated_referrals(intake),
        clinic.withColumnsRenamed(column_mapping),
        key=join_key,
        left_time="referral_date",
        right_time="first_booking_date",
        direction="forward",
        payload=[*column_mapping.values(), "appointment_attendance_status"],
        ties=[
            "first_clinic_date",
            "record_source",
            -since_epoch("microsecond", "load_timestamp"),
            "appointment_attendance_status",
            "clinic_speciality",
        ],
        hot=find_hot_keys(KeyColumn(intake, join_key), KeyColumn(clinic, join_key)),
    )


def with_stage_days(linked: DataFrame, clock: RunClock) -> DataFrame:
    """Add the calendar-day waits, periods and flags shared by the current and legacy rules."""
    received_date = "coalesce(date_received, referral_date)"
    wait_days = calendar_days(
        "referral_date", F.coalesce("first_clinic_date", clock.midnight())
    )
    return linked.withColumns(
        {
            "days_referral_to_received": calendar_days("referral_date", received_date),
            "days_received_to_triage": calendar_days(
                received_date, "first_booking_date"
            ),
            "days_triage_to_clinic": calendar_days(
                "first_booking_date", "first_clinic_date"
            ),
            "days_to_clinic": calendar_days("referral_date", "first_clinic_date"),
            "current_wait_days": wait_days,
            "clinic_rag": bucketize(wait_days, standards.CLINIC_RAG_THRESHOLDS, "RED"),
            "referral_month": month_start("referral_date"),
            "referral_week": week_start("referral_date"),
            "booking_week_commencing": week_start("first_booking_date"),
            "clinic_week_commencing": week_start("first_clinic_date"),
            "include_in_operational_reporting_flag": flag("no_opa is null"),
            "external_provider_flag": flag(IS_EXTERNAL),
            "load_timestamp": clock.stamp(),
        }
    )


def wait_buckets(days_column: str) -> dict[str, Column]:
    """Build the label and sort key for weekly wait buckets; null waits go in the last bucket."""
    weeks = f"if({days_column} < 0, 0, least({days_column} div 7, {_LAST_WAIT_WEEK}))"
    label_suffix = f"if({weeks} = {_LAST_WAIT_WEEK}, '+', '-' || ({weeks} + 1))"
    return {
        "wait_week_bucket": F.expr(f"{weeks} || {label_suffix} || ' Weeks'"),
        "wait_week_bucket_sort": F.expr(f"int({weeks} + 1)"),
    }


def pathway(linked: DataFrame, clock: RunClock) -> DataFrame:
    """Build the oncology fact table: `first_clinics` with waits, reporting groups and buckets."""
    is_external = F.expr("external_provider_flag = 1")
    is_deferred = F.expr(f"days_triage_to_clinic > {standards.DEFERRED_CLINIC_DAYS}")
    is_included = F.expr("no_opa is null")
    is_operational = is_included & F.expr(
        f"days_triage_to_clinic < {standards.DEFERRED_CLINIC_DAYS}"
    )
    is_unbooked = is_included & ~is_external & F.isnull("first_clinic_date")
    is_completed = is_operational & (F.col("first_clinic_date") <= clock.midnight())
    is_upcoming = is_operational & (F.col("first_clinic_date") > clock.midnight())
    recent_cutoff = clock.midnight(-standards.RECENT_DAYS)
    group_rules = {
        "External Provider": is_external,
        "Deferred Follow-up": is_deferred,
        "Future Booked": is_upcoming,
        "Historic": is_completed,
    }
    # The chart sort order uses a different rule precedence from the group labels.
    chart_order = dict(
        enumerate(
            [is_unbooked, is_upcoming, is_deferred, is_completed, is_external], start=1
        )
    )
    classified = with_stage_days(linked, clock).withColumns(
        {
            "days_received_to_triage": F.expr("greatest(days_received_to_triage, 0)"),
            "deferred_followup_flag": flag(is_deferred),
            "operational_clinic_wait_flag": flag(is_operational),
            "active_referral_flag": flag(is_unbooked),
            "completed_operational_clinic_flag": flag(is_completed),
            "future_operational_clinic_flag": flag(is_upcoming),
            "operational_wait_days": only_if(
                is_unbooked | is_operational, "current_wait_days"
            ),
            "future_booked_wait_days": only_if(is_upcoming, "days_to_clinic"),
            "patient_group": classify(group_rules, "Waiting"),
            "patient_group_sort": classify(chart_order, 99),
            "last_30_day_booking_flag": flag(
                is_included & (F.col("first_booking_date") >= recent_cutoff)
            ),
            "last_30_day_clinic_flag": flag(
                is_completed & (F.col("first_clinic_date") >= recent_cutoff)
            ),
        }
    )
    return classified.withColumns(wait_buckets("operational_wait_days")).select(
        *PATHWAY_COLUMNS
    )


def referral_events(pathways: DataFrame) -> DataFrame:
    """Deduplicate events by NHS number and referral time, keeping the lowest ``r_number``."""
    event_keys = ["nhs_number", "referral_date"]
    return first_per_key(pathways, event_keys, ["r_number"]).select(
        *event_keys,
        "first_booking_date",
        "first_clinic_date",
        "appointment_attendance_status",
    )


def predicted_rt_demand(pathways: DataFrame, clock: RunClock) -> DataFrame:
    """Return patients due to see a clinical oncologist, who are likely to need radiotherapy."""
    forecast_range = clock.midnight(), clock.midnight(standards.OUTLOOK_DAYS)
    return pathways.filter(
        F.col("clinic_type").ilike("clin%")
        & F.col("first_clinic_date").between(*forecast_range)
    ).select("nhs_number", "first_clinic_date", "oncologist", "speciality_referred")
