"""The oncology pathway under the legacy rules, kept so that old reports can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane import standards
from carelane.clock import RunClock
from carelane.functions.rules import classify, flag, only_if
from carelane.functions.times import elapsed_days
from carelane.plans.oncology import IS_EXTERNAL, wait_buckets, with_stage_days

PATHWAY_COLUMNS = """
    nhs_number r_number oncologist speciality_referred no_opa clinic_type referral_source
    clinic_speciality referral_date date_received first_booking_date first_clinic_date
    appointment_attendance_status referral_month referral_week has_clinic active_referral_flag
    external_provider_flag non_standard_pathway_flag days_to_clinic current_wait_days
    days_referral_to_received days_received_to_triage days_triage_to_clinic load_timestamp
    wait_days_for_chart clinic_rag patient_group include_in_operational_reporting_flag
    wait_week_bucket wait_week_bucket_sort future_booked_wait_days last_30_day_clinic_flag
    last_30_day_booking_flag operational_clinic_wait_flag clinic_week_commencing patient_group_sort
    completed_operational_clinic_flag booking_week_commencing
""".split()

IS_REPORTED = "no_opa is distinct from 'Duplicate'"


def pathway(linked: DataFrame, clock: RunClock) -> DataFrame:
    """Build the legacy oncology fact table, excluding referrals marked as duplicates."""
    return with_legacy_rules(linked, clock).filter(IS_REPORTED).select(*PATHWAY_COLUMNS)


def with_legacy_rules(linked: DataFrame, clock: RunClock) -> DataFrame:
    """Add the legacy measures to every linked referral, overwriting columns of the same name."""
    is_booked = F.isnotnull("first_clinic_date")
    is_upcoming = F.col("first_clinic_date") > clock.midnight()
    is_timely = F.expr(f"days_triage_to_clinic <= {standards.DEFERRED_CLINIC_DAYS}")
    is_standard = F.isnull("no_opa")
    is_external = F.expr(IS_EXTERNAL)
    recent_cutoff = clock.midnight(-standards.RECENT_DAYS)
    group_rules = {
        "Deferred Follow-up": ~is_timely,
        "Future Booked": is_upcoming,
        "Historic": is_booked,
        "External Provider": is_external,
    }
    scheduled_wait_days = only_if(
        is_upcoming, elapsed_days("referral_date", "first_clinic_date")
    )
    classified = with_stage_days(linked, clock).withColumns(
        {
            "has_clinic": flag(is_booked),
            "non_standard_pathway_flag": flag(~is_standard),
            "active_referral_flag": flag(~is_booked & is_standard & ~is_external),
            "operational_clinic_wait_flag": flag(is_timely),
            "completed_operational_clinic_flag": flag(
                is_timely & is_standard & ~is_upcoming
            ),
            "future_booked_wait_days": only_if(
                is_timely & is_standard & is_upcoming, "days_to_clinic"
            ),
            "last_30_day_clinic_flag": flag(
                F.col("first_clinic_date") >= recent_cutoff
            ),
            "last_30_day_booking_flag": flag(
                F.col("first_booking_date") > recent_cutoff
            ),
            "wait_days_for_chart": F.coalesce(scheduled_wait_days, "current_wait_days"),
            "patient_group": classify(group_rules, "Waiting"),
            "patient_group_sort": classify(
                {1: ~is_booked, 2: is_upcoming & is_timely, 3: ~is_timely}, 4
            ),
        }
    )
    return classified.withColumns(wait_buckets("wait_days_for_chart"))
