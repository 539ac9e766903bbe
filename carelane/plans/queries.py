"""Entry points for querying the models from a folder of input tables or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.clock import DEFAULT_CLOCK, RunClock
from carelane.plans import catalog, lookups, oncology, oncology_legacy, rt_pathway
from carelane.plans.rt_episodes import Link, build_linked_episodes
from carelane.plans.rt_events import EPISODE_KEY
from carelane.sources.tables import Tables, publish
from carelane.sources.warehouse import Warehouse


def dim_rcr_seed(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the urgency category and target lookups, and count the bookings per mapped activity."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.change() as transaction:
        lookups.seed_rcr_lookups(transaction)
    categories = publish(lookups.CATEGORIES, warehouse.read(lookups.CATEGORIES))
    targets = publish(lookups.TARGETS, warehouse.read(lookups.TARGETS))
    booking_tasks = Tables.open(spark, folder)["rt_booking"]
    activity_counts = booking_tasks.groupBy(
        F.col("activity_name").alias("raw_activity_name")
    ).count()
    return (
        categories.join(targets, "rcr_category")
        .join(activity_counts, "raw_activity_name", "left")
        .withColumn("bookings", F.zeroifnull("count"))
        .select(
            "rcr_category",
            "raw_activity_name",
            "target_days",
            "target_hours",
            "bookings",
        )
    )


def dim_icd10_seed(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine the standard and service-specific ICD-10 code ranges, and store the lookup."""
    with Warehouse(spark, warehouse_dir).change() as transaction:
        ranges = lookups.seed_icd_ranges(transaction, Tables(spark, input_dir))
    return publish("dim_icd10_mapping", ranges)


def int_rt_machine_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every machine appointment slot with its date, duration and type."""
    return _publish_view("int_rt_machine_appointments", spark, folder)


def int_rt_machine_capacity_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each machine's daily operating hours, based on its opening and closing markers."""
    return _publish_view("int_rt_machine_capacity_window", spark, folder)


def fact_rt_machine_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store capacity, lost time, demand and utilisation per machine and day."""
    return _build_fact("fact_rt_machine_capacity", spark, folder)


def int_oncology_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the manually maintained oncology referral list into one record per patient."""
    return _publish_view("int_oncology_referrals", spark, folder)


def int_oncology_clinic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's first booking and first clinic, with that clinic's latest outcome."""
    return _publish_view("int_oncology_clinic_events", spark, folder)


def oncology_first_clinic(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each oncology referral with its first clinic booking and the days between stages."""
    columns = """r_number nhs_number referral_date date_received first_booking_date
        first_clinic_date appointment_attendance_status clinic_speciality days_referral_to_received
        days_received_to_triage days_triage_to_clinic days_to_clinic current_wait_days"""
    pathways = catalog.load_model(
        "fact_oncology_pathway", Tables.open(spark, folder), clock
    )
    return pathways.select(*columns.split())


def oncology_wait_status(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each oncology referral's status: waiting, booked, seen, deferred or external."""
    columns = """r_number include_in_operational_reporting_flag external_provider_flag
        deferred_followup_flag operational_clinic_wait_flag active_referral_flag
        completed_operational_clinic_flag future_operational_clinic_flag operational_wait_days
        future_booked_wait_days patient_group patient_group_sort"""
    pathways = catalog.load_model(
        "fact_oncology_pathway", Tables.open(spark, folder), clock
    )
    return pathways.select(*columns.split())


def fact_oncology_pathway(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build and store each oncology patient's waiting time for a first clinic appointment."""
    return _build_fact("fact_oncology_pathway", spark, folder, clock)


def fact_oncology_pathway_legacy(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build and store oncology waiting times using the legacy rules, to reproduce old reports."""
    tables = Tables.open(spark, folder)
    linked = oncology.first_clinics(
        tables["oncology_intake"], tables["oncology_clinic"]
    )
    return _store_and_publish(
        "fact_oncology_pathway_legacy", oncology_legacy.pathway(linked, clock)
    )


def int_oncology_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return oncology events deduplicated by NHS number and referral time."""
    return _publish_view("int_oncology_events", spark, folder)


def fact_predicted_rt_demand(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return patients who see a clinical oncologist within 30 days and may need radiotherapy."""
    return _publish_view("fact_predicted_rt_demand", spark, folder, clock)


def int_rt_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Return dated radiotherapy referrals deduplicated by patient and referral time."""
    return _publish_view("int_rt_referral", spark, folder)


def int_rt_booking_events(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each patient's booking tasks into a first completion date and urgency category."""
    return _publish_view("int_rt_booking_events", spark, folder)


def int_rt_ecad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid earliest clinically appropriate dates (ECADs)."""
    return _publish_view("int_rt_ecad_events", spark, folder)


def int_rt_ct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed CT planning scans."""
    return _publish_view("int_rt_ct_events", spark, folder)


def int_rt_treat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return dated treatment appointments, with free-text statuses mapped to status groups."""
    return _publish_view("int_rt_treat_events", spark, folder)


def int_rt_treat_summary(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Flag whether each patient has completed, upcoming or cancelled treatments."""
    return _publish_view("int_rt_treat_summary", spark, folder, clock)


def rt_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each patient's radiotherapy history into episodes from one referral to the next."""
    columns = """rt_pathway_id r_number nhs_number rt_referral_date next_rt_referral_date oncologist
        diagnosis_icd10 icd_prefix"""
    return build_linked_episodes(Tables.open(spark, folder), Link.NOTHING).select(
        *columns.split()
    )


def rt_episode_tumour_group(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each episode's tumour group in the prioritised ICD-10 code ranges."""
    return _select_episodes(
        spark, folder, Link.TUMOUR_GROUP, "diagnosis_icd10 icd_prefix tumour_group"
    )


def rt_episode_planning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode's latest ECAD and first CT planning scan."""
    return _select_episodes(
        spark, folder, Link.ECAD | Link.CT, "ecad_referral_date ct_date has_ct_flag"
    )


def rt_episode_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the completed, pending and cancelled treatment appointments in each episode."""
    columns = """has_completed has_active_booking has_cancelled first_completed_treat_date
        next_treatment_date activity_note"""
    return _select_episodes(spark, folder, Link.TREATMENT, columns)


def rt_episode_oncology_link(spark: SparkSession, folder: str) -> DataFrame:
    """Return the oncology referral that led to each episode."""
    columns = """nhs_number oncology_referral_date oncology_booking_date oncology_clinic_date
        oncology_appointment_attendance_status speciality_referred"""
    return _select_episodes(spark, folder, Link.CLINIC, columns)


def rt_pathway_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode's urgency category, target and current status."""
    columns = """rcr_category target_days booking_completed_date rt_pathway_status performance_group
        treated_flag is_active_pathway include_in_analysis_flag booking_open_flag"""
    return _select_pathways(spark, folder, Link.NOTHING, columns)


def rt_pathway_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days between each episode's milestones, from oncology referral to treatment."""
    columns = """days_onc_to_clinic days_clinic_to_rt days_oncology_to_booking
        days_oncology_booking_to_oncology_clinic days_rt_to_booking days_rt_to_ct days_booking_to_ct
        days_rt_to_treat days_ecad_to_treat days_ct_to_treat days_oncology_to_treatment
        days_rt_to_treatment days_ecad_to_treatment days_oncology_to_rt"""
    return _select_pathways(
        spark, folder, Link.ECAD | Link.CT | Link.ONCOLOGY | Link.CLINIC, columns
    )


def rt_target_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode's performance against the 31-day, 62-day and urgency category targets."""
    columns = """cwt_31_day_flag cwt_62_day_flag valid_clinical_delay_flag rcr_within_target_flag
        rcr_breach_days rcr_performance_band"""
    return _select_pathways(spark, folder, Link.ECAD | Link.ONCOLOGY, columns)


def rt_booking_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each episode's booking is predicted to breach its urgency category target."""
    columns = "predicted_breach_days predicted_breach_flag booking_rag_status"
    return _select_pathways(spark, folder, Link.ECAD, columns)


def rt_breach_risk(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the days until each untreated episode breaches its category and 62-day targets."""
    columns = """operational_start_date active_days_since_ecad days_to_rcr_breach days_to_62_breach
        active_rcr_breach_flag currently_breaching_62_flag overdue_62_day operational_risk_group"""
    return _select_pathways(spark, folder, Link.ECAD | Link.ONCOLOGY, columns, clock)


def fact_rt_pathway(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build and store every radiotherapy episode with all its milestones, waits and risks."""
    return _build_fact("fact_rt_pathway", spark, folder, clock)


def fact_full_pathway(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the reporting view of treated and active pathways (oncology referral to treatment)."""
    return _publish_view("fact_full_pathway", spark, folder, clock)


def _publish_view(
    name: str, spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    return publish(name, catalog.load_model(name, Tables.open(spark, folder), clock))


def _build_fact(
    name: str, spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    return _store_and_publish(
        name, catalog.FACTS[name](Tables.open(spark, folder), clock)
    )


def _store_and_publish(name: str, df: DataFrame) -> DataFrame:
    return publish(name, Warehouse(df.sparkSession).replace(name, df))


def _select_episodes(
    spark: SparkSession, folder: str, links: Link, columns: str
) -> DataFrame:
    return build_linked_episodes(Tables.open(spark, folder), links).select(
        *EPISODE_KEY, *columns.split()
    )


def _select_pathways(
    spark: SparkSession,
    folder: str,
    links: Link,
    columns: str,
    clock: RunClock = DEFAULT_CLOCK,
) -> DataFrame:
    pathways = rt_pathway.pathway(
        Tables.open(spark, folder), clock, links | Link.BOOKING
    )
    return pathways.select(*rt_pathway.PATHWAY_KEY, *columns.split())
