"""Registry of warehouse models: stored fact tables, views and their inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.plans import lookups, machines, oncology, rt_events, rt_pathway
from carelane.plans.rt_episodes import Link, build_linked_episodes
from carelane.session import map_concurrently
from carelane.sources.tables import Tables, publish

Model = Callable[[Tables, RunClock], DataFrame]

FACTS: dict[str, Model] = {
    "fact_oncology_pathway": lambda tables, clock: oncology.pathway(
        oncology.first_clinics(tables["oncology_intake"], tables["oncology_clinic"]),
        clock,
    ),
    "fact_rt_pathway": lambda tables, clock: rt_pathway.pathway(tables, clock).select(
        *rt_pathway.FACT_COLUMNS
    ),
    "fact_rt_machine_capacity": lambda tables, _: machines.daily_capacity(
        machines.diary_entries(tables["machine_appointments"])
    ),
}

VIEWS: dict[str, Model] = {
    lookups.CATEGORIES: lambda tables, _: lookups.load_categories(tables),
    lookups.TARGETS: lambda tables, _: lookups.targets(tables),
    "int_oncology_referrals": lambda tables, _: oncology.referrals(
        tables["oncology_intake"]
    ),
    "int_oncology_clinic_events": lambda tables, _: oncology.clinic_events(
        tables["oncology_clinic"]
    ),
    "int_oncology_events": lambda tables, clock: oncology.referral_events(
        load_model("fact_oncology_pathway", tables, clock)
    ),
    "int_rt_referral": lambda tables, _: rt_events.referrals(tables["rt_referral"]),
    "int_rt_booking_events": lambda tables, _: rt_events.bookings(
        tables["rt_booking"], lookups.load_categories(tables)
    ),
    "int_rt_ecad_events": lambda tables, _: rt_events.ecads(tables["rt_ecad"]),
    "int_rt_ct_events": lambda tables, _: rt_events.scans(tables["rt_ct"]),
    "int_rt_treat_events": lambda tables, _: rt_events.treatments(tables["rt_treat"]),
    "int_rt_treat_summary": lambda tables, clock: rt_events.treatment_summary(
        rt_events.treatments(tables["rt_treat"]), clock
    ),
    "int_rt_machine_appointments": lambda tables, _: machines.classify_slots(
        tables["machine_appointments"]
    ),
    "int_rt_machine_capacity_window": lambda tables, _: machines.operating_windows(
        machines.diary_entries(tables["machine_appointments"])
    ),
    "fact_predicted_rt_demand": lambda tables, clock: oncology.predicted_rt_demand(
        load_model("fact_oncology_pathway", tables, clock), clock
    ),
    "fact_full_pathway": lambda tables, clock: rt_pathway.full_pathway(
        load_model("fact_rt_pathway", tables, clock), clock
    ),
}

MODELS = FACTS | VIEWS

# Functions that recompute a stored fact table's measures from the milestones it already contains.
_MEASURE_REFRESHERS = {
    "fact_oncology_pathway": oncology.pathway,
    "fact_rt_pathway": rt_pathway.with_measures,
}


def load_model(name: str, tables: Tables, clock: RunClock) -> DataFrame:
    """Load a model from the warehouse, or build it from staging if it is not stored.

    Wait and risk measures are computed as of the run date, regardless of when a fact was stored.
    """
    if name in _MEASURE_REFRESHERS and tables.is_stored(name):
        return _MEASURE_REFRESHERS[name](tables[name], clock)
    return tables.stored_or(name, lambda: MODELS[name](tables, clock))


def load_rt_pathways(tables: Tables, clock: RunClock, links: Link) -> DataFrame:
    """Load the radiotherapy fact table if stored, or build only the part covered by ``links``.

    Unless bookings are linked, ``copies`` is the number of pathways that each row represents.
    """
    if tables.is_stored("fact_rt_pathway"):
        return load_model("fact_rt_pathway", tables, clock).withColumn(
            "copies", F.lit(1)
        )
    return rt_pathway.pathway(tables, clock, links)


def load_rt_episodes(tables: Tables, links: Link, *columns: str) -> DataFrame:
    """Load one row per episode from the fact table if stored, or build them using ``links``."""
    select_cols = [*rt_events.EPISODE_KEY, *columns]
    if tables.is_stored("fact_rt_pathway"):
        return tables["fact_rt_pathway"].select(*select_cols).distinct()
    return build_linked_episodes(tables, links).select(*select_cols)


def publish_models(tables: Tables, clock: RunClock) -> dict[str, DataFrame]:
    """Register every model so that it can be queried by name in SQL."""
    models = map_concurrently(
        tables.spark, lambda name: load_model(name, tables, clock), MODELS
    )
    return {name: publish(name, df) for name, df in zip(MODELS, models)}
