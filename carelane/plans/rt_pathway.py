"""Radiotherapy pathway measures: episode status, waiting times and performance against targets.

Days here are whole 24-hour periods, unlike the calendar days of the oncology pathway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.rules import bucketize, classify, flag, only_if
from carelane.functions.times import elapsed_days, forward_days, week_start
from carelane.plans.rt_episodes import Link, build_linked_episodes
from carelane.sources.tables import Tables
from carelane.standards import (
    AT_RISK_DAYS,
    MINOR_BREACH_DAYS,
    ONCOLOGY_REFERRAL_STANDARD_DAYS,
    RT_REFERRAL_STANDARD_DAYS,
)

PATHWAY_KEY = ["r_number", "rt_referral_date", "booking_nhs_number"]

FACT_COLUMNS = """
    rt_pathway_id r_number nhs_number rt_referral_date oncology_referral_date oncology_booking_date
    oncology_clinic_date oncology_appointment_attendance_status speciality_referred
    ecad_referral_date ct_date first_completed_treat_date next_treatment_date diagnosis_icd10
    icd_prefix oncologist rcr_category target_days booking_completed_date activity_note tumour_group
    has_completed has_active_booking has_cancelled has_ct_flag rt_pathway_status is_active_pathway
    cwt_62_day_flag cwt_31_day_flag days_ecad_to_treatment days_onc_to_clinic days_clinic_to_rt
    days_oncology_to_rt days_rt_to_booking days_rt_to_ct days_booking_to_ct days_rt_to_treat
    days_ecad_to_treat days_ct_to_treat days_oncology_to_booking
    days_oncology_booking_to_oncology_clinic rcr_within_target_flag rcr_breach_days
    rcr_performance_band predicted_breach_flag predicted_breach_days active_rcr_breach_flag
    active_days_since_ecad booking_rag_status overdue_62_day performance_group
    include_in_analysis_flag treated_flag booking_open_flag currently_breaching_62_flag
    days_oncology_to_treatment days_rt_to_treatment valid_clinical_delay_flag days_to_62_breach
    days_to_rcr_breach operational_start_date operational_risk_group rt_week_commencing
    ct_week_commencing treat_week_commencing load_timestamp
""".split()

FULL_PATHWAY_COLUMNS = """
    pathway_id nhs_number r_number treatment_modality oncology_referral_date oncology_booking_date
    oncology_clinic_date oncology_appointment_attendance_status rt_referral_date
    booking_completed_date ct_date treatment_date ecad_referral_date rt_week_commencing
    ct_week_commencing treat_week_commencing has_active_booking has_completed has_ct_flag
    valid_clinical_delay_flag rcr_category days_oncology_booking_to_oncology_clinic
    days_oncology_to_booking days_onc_to_clinic days_clinic_to_rt days_oncology_to_rt
    days_rt_to_booking days_booking_to_ct days_ct_to_treat days_oncology_to_treatment
    days_rt_to_treatment days_ecad_to_treatment cwt_31_day_flag cwt_62_day_flag target_days
    performance_group days_to_62_breach predicted_breach_flag overdue_62_day operational_risk_group
    active_rcr_breach_flag days_to_rcr_breach booking_rag_status next_treatment_date oncologist
    tumour_group speciality_referred activity_note load_timestamp
""".split()

# Pathway milestone columns, in their usual chronological order.
_ONCOLOGY_REFERRAL = "oncology_referral_date"
_CLINIC_BOOKED = "oncology_booking_date"
_CLINIC = "oncology_clinic_date"
_REFERRAL = "rt_referral_date"
_ECAD = "ecad_referral_date"
_BOOKED = "booking_completed_date"
_SCAN = "ct_date"
_APPOINTMENT = "next_treatment_date"
_TREATMENT = "first_completed_treat_date"

_IS_TREATED = "has_completed = 1"
_IS_UNTREATED = "has_completed = 0"
_IS_ACTIVE = "has_completed = 0 and has_active_booking = 1"


def pathway(
    tables: Tables, clock: RunClock, links: Link = Link.EVERYTHING
) -> DataFrame:
    """Build episodes with their treatments, the requested ``links`` and the available measures."""
    links |= Link.TREATMENT
    if Link.BOOKING not in links:
        links |= Link.URGENCY
    return with_measures(build_linked_episodes(tables, links), clock, links)


def with_measures(
    episodes: DataFrame, clock: RunClock, links: Link = Link.EVERYTHING
) -> DataFrame:
    """Add the measures supported by ``links``, overwriting any columns of the same name."""
    measure_builders = {
        Link.TREATMENT: lambda: _progress_measures(clock),
        Link.BOOKING: _booking_state,
        Link.ECAD: lambda: _category_outcome() | _category_risk(clock),
        Link.ECAD | Link.BOOKING: _booking_risk,
        Link.CT: _planning_waits,
        Link.CT
        | Link.BOOKING: lambda: {"days_booking_to_ct": forward_days(_BOOKED, _SCAN)},
        Link.ONCOLOGY: lambda: _oncology_waits(clock),
        Link.CLINIC: _clinic_waits,
    }
    measures = {}
    for required_links, build_measures in measure_builders.items():
        if required_links in links:
            measures |= build_measures()
    return episodes.withColumns(measures)


def status(booking_completed: Column) -> Column:
    """Derive an episode's status from its treatments, falling back to its booking task."""
    status_rules = {
        "Treated": _IS_TREATED,
        "Active": _IS_ACTIVE,
        "Closed - Cancelled": "has_cancelled = 1",
        "Closed - No Treatment": booking_completed,
    }
    return classify(status_rules, "Awaiting Booking")


def filter_reportable(pathways: DataFrame) -> DataFrame:
    """Keep the pathways used in reports: those that are treated or have a treatment booked."""
    return pathways.filter("has_completed = 1 or has_active_booking = 1")


def full_pathway(pathways: DataFrame, clock: RunClock) -> DataFrame:
    """Build the reporting view of the pathways selected by `filter_reportable`."""
    column_renames = {"rt_pathway_id": "pathway_id", _TREATMENT: "treatment_date"}
    return (
        filter_reportable(pathways)
        .withColumnsRenamed(column_renames)
        .withColumns(
            {"treatment_modality": F.lit("RT"), "load_timestamp": clock.stamp()}
        )
        .select(*FULL_PATHWAY_COLUMNS)
    )


def _progress_measures(clock: RunClock) -> dict[str, Column]:
    """Return episode progress and waiting-time compliance, measured from the RT referral."""
    wait_days = elapsed_days(_REFERRAL, _TREATMENT)
    is_overdue = F.col(_REFERRAL) < clock.midnight(-ONCOLOGY_REFERRAL_STANDARD_DAYS)
    return {
        "performance_group": classify(
            {"Historic": _IS_TREATED, "Active": _IS_ACTIVE}, "Exclude"
        ),
        "treated_flag": F.col("has_completed"),
        "is_active_pathway": flag(_IS_ACTIVE),
        "include_in_analysis_flag": F.greatest("has_completed", "has_active_booking"),
        "days_rt_to_treat": wait_days,
        "days_rt_to_treatment": wait_days,
        "cwt_31_day_flag": flag(wait_days <= RT_REFERRAL_STANDARD_DAYS),
        "overdue_62_day": flag(F.expr(_IS_ACTIVE) & is_overdue),
        "rt_week_commencing": week_start(_REFERRAL),
        "treat_week_commencing": week_start(_TREATMENT),
        "load_timestamp": clock.stamp(),
    }


def _booking_state() -> dict[str, Column]:
    """Return the measures that depend on completion of the booking task."""
    return {
        "rt_pathway_status": status(F.isnotnull(_BOOKED)),
        "booking_open_flag": flag(F.isnull(_BOOKED)),
        "days_rt_to_booking": forward_days(_REFERRAL, _BOOKED),
    }


def _booking_risk() -> dict[str, Column]:
    """Predict a breach when the booking task alone exceeded the urgency category's target."""
    breach_days = only_if(
        _IS_ACTIVE, elapsed_days(_ECAD, _BOOKED) - F.col("target_days")
    )
    return {
        "predicted_breach_days": breach_days,
        "predicted_breach_flag": flag(breach_days > 0),
    }


def _category_outcome() -> dict[str, Column]:
    """Measure treated episodes against the target for their urgency category."""
    breach_days = elapsed_days(_ECAD, _TREATMENT) - F.col("target_days")
    within_target = breach_days <= 0
    band_rules = {
        "No ECAD": F.isnull(_ECAD),
        "Within Target": within_target,
        "Minor Breach": breach_days <= MINOR_BREACH_DAYS,
    }
    missed_standard = elapsed_days(_REFERRAL, _TREATMENT) > RT_REFERRAL_STANDARD_DAYS
    return {
        "days_ecad_to_treat": forward_days(_ECAD, _TREATMENT),
        "rcr_breach_days": breach_days,
        "rcr_within_target_flag": only_if(_IS_TREATED, flag(within_target)),
        "rcr_performance_band": only_if(
            _IS_TREATED, classify(band_rules, "Major Breach")
        ),
        "valid_clinical_delay_flag": flag(missed_standard & within_target),
    }


def _category_risk(clock: RunClock) -> dict[str, Column]:
    """Assess the risk of breaching the category target from the booked and elapsed waits."""
    start_date = F.coalesce(_ECAD, _REFERRAL)
    target = F.col("target_days")
    days_waited = only_if(_IS_UNTREATED, elapsed_days(start_date, clock.midnight()))
    days_left = target - days_waited
    risk_rules = {
        "Completed": _IS_TREATED,
        "Breaching": days_left < 0,
        "At Risk": days_left < AT_RISK_DAYS,
    }
    booked_wait = elapsed_days(start_date, _APPOINTMENT)
    rag_status = bucketize(
        booked_wait, {"GREEN": target, "AMBER": RT_REFERRAL_STANDARD_DAYS}, "RED"
    )
    return {
        "operational_start_date": start_date,
        "active_days_since_ecad": days_waited,
        "days_to_rcr_breach": days_left,
        "active_rcr_breach_flag": flag(days_left < 0),
        "operational_risk_group": classify(risk_rules, "Within Target"),
        "days_ecad_to_treatment": booked_wait,
        "booking_rag_status": F.when(F.isnull(_APPOINTMENT), "Unbooked").otherwise(
            rag_status
        ),
    }


def _planning_waits() -> dict[str, Column]:
    """Return the waiting times before and after the planning CT scan."""
    return {
        "days_rt_to_ct": forward_days(_REFERRAL, _SCAN),
        "days_ct_to_treat": forward_days(_SCAN, _TREATMENT),
        "ct_week_commencing": week_start(_SCAN),
    }


def _oncology_waits(clock: RunClock) -> dict[str, Column]:
    """Return waiting times from the oncology referral and compliance with the 62-day standard."""
    total_wait = elapsed_days(_ONCOLOGY_REFERRAL, _TREATMENT)
    days_waited = only_if(
        _IS_UNTREATED, elapsed_days(_ONCOLOGY_REFERRAL, clock.midnight())
    )
    return {
        "days_oncology_to_rt": F.zeroifnull(
            elapsed_days(_ONCOLOGY_REFERRAL, _REFERRAL)
        ),
        "days_oncology_to_treatment": total_wait,
        "cwt_62_day_flag": flag(total_wait <= ONCOLOGY_REFERRAL_STANDARD_DAYS),
        "days_to_62_breach": ONCOLOGY_REFERRAL_STANDARD_DAYS - days_waited,
        "currently_breaching_62_flag": flag(
            days_waited > ONCOLOGY_REFERRAL_STANDARD_DAYS
        ),
    }


def _clinic_waits() -> dict[str, Column]:
    """Return the waiting times before and after the first oncology clinic."""
    return {
        "days_oncology_to_booking": forward_days(_ONCOLOGY_REFERRAL, _CLINIC_BOOKED),
        "days_oncology_booking_to_oncology_clinic": forward_days(
            _CLINIC_BOOKED, _CLINIC
        ),
        "days_onc_to_clinic": forward_days(_ONCOLOGY_REFERRAL, _CLINIC),
        "days_clinic_to_rt": forward_days(_CLINIC, _REFERRAL),
    }
