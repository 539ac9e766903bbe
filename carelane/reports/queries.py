"""Query entry points for the reports.

Given a built warehouse, the queries read its stored fact tables. Given a folder of input tables,
they compute only the part of each fact table that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.clock import DEFAULT_CLOCK, RunClock
from carelane.ingest.loads import load_newest
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.intervals import MAX_SEARCHED_INTERVALS
from carelane.plans import catalog, lookups, rt_events
from carelane.plans.machines import diary_entries
from carelane.plans.rt_episodes import (
    Link,
    find_hot_patient_keys,
    build_linked_episodes,
)
from carelane.reports import data_quality, identities, machines, oncology, radiotherapy
from carelane.reports.changes import pathway_changes
from carelane.reports.stage_waits import stage_waits
from carelane.session import map_concurrently
from carelane.sources.schemas import STAGING
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Warehouse

_TREATMENT_COLUMNS = (
    "has_completed",
    "has_active_booking",
    "first_completed_treat_date",
    "next_treatment_date",
)


def oncology_waiting_list_profile(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Summarise the booked and unbooked oncology waiting list by speciality and weeks waited."""
    return oncology.waiting_list_profile(_load_oncology_pathways(spark, folder, clock))


def oncology_weekly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count referrals, bookings, first clinics and the resulting backlog by speciality and week."""
    return oncology.weekly_flow(_load_oncology_pathways(spark, folder))


def oncology_30_day_kpis(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Report waiting patients and the last 30 days' booking and clinic waits per oncologist."""
    return oncology.headline_figures(_load_oncology_pathways(spark, folder, clock))


def oncology_rule_change_impact(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare patients' reporting groups under the superseded and current rules."""
    return oncology.rule_change_impact(
        _load_oncology_pathways(spark, folder, clock), clock
    )


def clinic_non_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Count missed clinic appointments by speciality and month."""
    return oncology.non_attendance(Tables.open(spark, folder)["oncology_clinic"])


def waiting_time_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly compliance with the 31- and 62-day standards, by tumour group and overall."""
    links = Link.ECAD | Link.ONCOLOGY | Link.TUMOUR_GROUP
    return radiotherapy.monthly_compliance(_load_rt_pathways(spark, folder, links))


def rcr_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly treatment starts with RCR category targets, with a rolling four-week rate."""
    return radiotherapy.category_performance(
        _load_rt_pathways(spark, folder, Link.ECAD)
    )


def pathway_stage_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise waiting times by pathway stage and tumour group to identify bottlenecks."""
    tables = Tables.open(spark, folder)
    pathways = catalog.load_rt_pathways(
        tables, DEFAULT_CLOCK, Link.CT | Link.CLINIC | Link.TUMOUR_GROUP
    )
    bookings = rt_events.bookings(tables["rt_booking"], lookups.load_categories(tables))
    return stage_waits(pathways, bookings)


def referral_cohort_funnel(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Track monthly oncology referral cohorts through clinic, radiotherapy, scan and treatment."""
    tables = Tables.open(spark, folder)
    episodes = build_linked_episodes(tables, Link.ONCOLOGY | Link.CT | Link.TREATMENT)
    return oncology.cohort_funnel(
        _load_oncology_pathways(spark, folder, clock), episodes, clock
    )


def waits_by_machine_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise treated episodes' waits by their machine's load in the month after referral."""
    tables = Tables.open(spark, folder)
    return machines.waits_by_pressure(
        build_linked_episodes(tables, Link.TUMOUR_GROUP),
        rt_events.treatments(tables["rt_treat"]),
        _capacity(tables),
        find_hot_patient_keys(tables["rt_referral"], [tables["rt_treat"]]),
    )


def oncologist_breach_worklist(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the ten most urgent booked but untreated episodes for each oncologist."""
    pathways = _load_rt_pathways(spark, folder, Link.ECAD | Link.ONCOLOGY, clock)
    return radiotherapy.breach_worklist(pathways)


def rt_waiting_list_history(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Report the size and age of the radiotherapy waiting list on each Monday of the past year."""
    return radiotherapy.waiting_list_history(
        _load_episodes_with_tumour_group(spark, folder), clock
    )


def rt_time_to_treatment_curve(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate the cumulative share treated by days since referral, censoring ongoing waits."""
    episodes = build_linked_episodes(
        Tables.open(spark, folder), Link.TREATMENT | Link.TUMOUR_GROUP
    )
    return radiotherapy.time_to_treatment_curve(episodes, clock)


def rt_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly radiotherapy referrals, planning scans and treatment starts by tumour group."""
    return radiotherapy.weekly_activity(
        _load_rt_pathways(spark, folder, Link.CT | Link.TUMOUR_GROUP)
    )


def rt_pathway_load_changes(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Dry-run today's loads in a scratch warehouse and return the new or changed episodes."""
    tables = Tables.open(spark, folder)
    feeds = ("rt_referral", "rt_booking", "rt_treat")
    with Warehouse(spark).change() as dry_run:
        map_concurrently(
            spark, lambda feed: load_newest(dry_run, tables, feed, clock), feeds
        )
    return pathway_changes(tables, tables.over(dry_run.view))


def approx_wait_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate referral-to-treatment wait percentiles, by tumour group and overall."""
    return radiotherapy.wait_percentiles(
        _load_episodes_with_tumour_group(spark, folder)
    )


def machine_weekly_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly machine utilisation and its week-over-week change."""
    return machines.weekly_utilisation(_capacity(Tables.open(spark, folder)))


def machine_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Report occupied, double-booked and idle time per machine and day, counting overlaps once."""
    return machines.occupancy(
        diary_entries(Tables.open(spark, folder)["machine_appointments"])
    )


def machine_backlog_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Track each machine's daily backlog to show how long excess demand takes to clear."""
    return machines.backlog_carryover(_capacity(Tables.open(spark, folder)))


def rt_demand_outlook(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare predicted and booked radiotherapy demand with spare capacity for the next 30 days."""
    tables = Tables.open(spark, folder)
    predicted_demand = catalog.load_model("fact_predicted_rt_demand", tables, clock)
    episodes = catalog.load_rt_episodes(tables, Link.TREATMENT, *_TREATMENT_COLUMNS)
    return machines.demand_outlook(predicted_demand, episodes, _capacity(tables), clock)


def machine_time_by_tumour_group(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute patient machine time to episodes and aggregate it by tumour group and month."""
    tables = Tables.open(spark, folder)
    slots = tables["machine_appointments"]
    hot_keys = find_hot_keys(
        KeyColumn(slots, "r_number"),
        KeyColumn(tables["rt_referral"], "r_number", MAX_SEARCHED_INTERVALS),
    )
    return machines.time_by_tumour_group(
        slots, build_linked_episodes(tables, Link.TUMOUR_GROUP), hot_keys
    )


def approx_machine_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient counts per machine, per month and overall."""
    return machines.patients_served(Tables.open(spark, folder)["machine_appointments"])


def unlinked_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates, scans and treatments that match no episode and are missing from other reports."""
    return data_quality.unlinked_events(Tables.open(spark, folder))


def pathway_sequence_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-order milestones, which the stage waits report silently excludes."""
    return data_quality.out_of_order_milestones(Tables.open(spark, folder))


def cancelled_ecads_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes timed from a cancelled earliest clinically appropriate date (ECAD)."""
    return data_quality.cancelled_ecads_in_use(Tables.open(spark, folder))


def patient_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find patients with multiple NHS numbers, which cause duplicate or broken pathways."""
    return identities.id_conflicts(
        _load_staging_with_columns(spark, folder, "r_number", "nhs_number")
    )


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster linked radiotherapy, NHS and hospital IDs across all feeds."""
    return identities.identity_clusters(
        _load_staging_with_columns(spark, folder, "nhs_number")
    )


def approx_frequent_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find dummy and placeholder patient IDs that are over-represented in a staging table."""
    return identities.frequent_ids(_load_staging_with_columns(spark, folder))


def _load_oncology_pathways(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    return catalog.load_model(
        "fact_oncology_pathway", Tables.open(spark, folder), clock
    )


def _load_rt_pathways(
    spark: SparkSession, folder: str, links: Link, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    return catalog.load_rt_pathways(Tables.open(spark, folder), clock, links)


def _load_episodes_with_tumour_group(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.open(spark, folder)
    links = Link.TREATMENT | Link.TUMOUR_GROUP
    return catalog.load_rt_episodes(tables, links, *_TREATMENT_COLUMNS, "tumour_group")


def _capacity(tables: Tables) -> DataFrame:
    return catalog.load_model("fact_rt_machine_capacity", tables, DEFAULT_CLOCK)


def _load_staging_with_columns(
    spark: SparkSession, folder: str, *columns: str
) -> dict[str, DataFrame]:
    tables = Tables.open(spark, folder)
    return {
        name: tables[name]
        for name in STAGING
        if set(columns) <= set(STAGING[name].names)
    }
