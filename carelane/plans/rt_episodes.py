"""Build radiotherapy episodes and join their events, bookings and oncology referrals.

An episode runs from one referral to the next referral with the same NHS number. Events are joined
on the radiotherapy ID, so episodes with the same ``r_number`` can overlap and share events.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from enum import Flag, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import flag, only_if
from carelane.functions.text import code_prefix, hash_key
from carelane.operators.hot_keys import (
    NO_KEYS,
    HotKeys,
    KeyColumn,
    find_hot_keys,
    salted_left_join,
)
from carelane.operators.intervals import (
    MAX_AGGREGATED_INTERVALS,
    EventSource,
    aggregate_in_intervals,
)
from carelane.operators.lookup import broadcast_if_small, range_lookup
from carelane.operators.timeline import asof_join, with_next_timestamp
from carelane.plans import lookups, oncology, rt_events
from carelane.plans.rt_events import IS_CANCELLED, IS_COMPLETED, IS_PENDING
from carelane.session import materialize, run_concurrently
from carelane.sources.tables import Tables
from carelane.standards import ECAD_LOOKBACK_DAYS

EPISODE_BOUNDS = {"start": "rt_referral_date", "end": "next_rt_referral_date"}

# Maps oncology referral columns to their names on the episode.
_ONCOLOGY_COLUMNS = {
    "referral_date": "oncology_referral_date",
    "first_booking_date": "oncology_booking_date",
    "first_clinic_date": "oncology_clinic_date",
    "appointment_attendance_status": "oncology_appointment_attendance_status",
    "speciality_referred": "speciality_referred",
}

# Each flag is set when its milestone column is not null.
_PRESENCE_FLAGS = {
    "has_ct_flag": "ct_date",
    "has_completed": "first_completed_treat_date",
    "has_active_booking": "next_treatment_date",
    "has_cancelled": "first_cancelled_date",
}


class Link(Flag):
    """The datasets to join to the episodes. Tables that are not requested are not read.

    ``CLINIC`` adds the ``ONCOLOGY`` referral together with its first clinic. ``BOOKING`` fans an
    episode out to one row per NHS number that its patient is booked under. ``URGENCY`` instead
    produces one row per urgency category, with ``copies`` counting the rows it represents.
    ``OWN_BOOKING`` adds the earliest completion among the booking tasks due within the episode.
    """

    NOTHING = 0
    ECAD = auto()
    CT = auto()
    TREATMENT = auto()
    BOOKING = auto()
    URGENCY = auto()
    OWN_BOOKING = auto()
    ONCOLOGY = auto()
    CLINIC = auto()
    TUMOUR_GROUP = auto()
    EVERYTHING = ECAD | CT | TREATMENT | BOOKING | ONCOLOGY | CLINIC | TUMOUR_GROUP


# Staging tables that are joined on ``r_number``.
_PATIENT_TABLES = {
    Link.ECAD: "rt_ecad",
    Link.CT: "rt_ct",
    Link.TREATMENT: "rt_treat",
    Link.BOOKING: "rt_booking",
    Link.URGENCY: "rt_booking",
    Link.OWN_BOOKING: "rt_booking",
}


def build_linked_episodes(tables: Tables, links: Link) -> DataFrame:
    """Build one row per episode with the linked columns; joining bookings can fan out an episode.

    Steps keyed on NHS number run before those keyed on ``r_number``, so that the latter share a
    single shuffle of the episodes. The result is lazy, but hot key detection and the tumour group
    lookup run eagerly.
    """
    referrals = tables["rt_referral"]
    staging_dfs = {
        link: tables[name] for link, name in _PATIENT_TABLES.items() if link in links
    }

    def join_patient_tables(
        hot_keys: HotKeys, episodes: DataFrame, *dfs: DataFrame
    ) -> DataFrame:
        dfs_by_link = dict(zip(staging_dfs, dfs))
        episodes = with_milestones(episodes, dfs_by_link, hot_keys)
        for link in dfs_by_link.keys() & {Link.BOOKING, Link.URGENCY}:
            bookings = _get_bookings_with_targets(dfs_by_link[link], tables, link)
            episodes = salted_left_join(
                episodes, bookings, "r_number", "rt_referral_date", hot_keys
            )
        return episodes.fillna({"copies": 1}) if Link.URGENCY in links else episodes

    episodes, hot_patient_keys, group_lookup = run_concurrently(
        tables.spark,
        lambda: _link_by_national_id(tables, links),
        lambda: find_hot_patient_keys(referrals, staging_dfs.values()),
        lambda: tumour_groups(tables) if Link.TUMOUR_GROUP in links else None,
    )
    if hot_patient_keys:
        # Materialize so the hot and non-hot key branches do not both recompute the NHS number steps.
        episodes = materialize(episodes, "episodes")
    episodes = hot_patient_keys.route(
        "r_number", [episodes, *staging_dfs.values()], join_patient_tables
    )
    episodes = episodes.withColumns(
        {
            "rt_pathway_id": hash_key("nhs_number", "rt_referral_date"),
            "icd_prefix": code_prefix("diagnosis_icd10"),
        }
    )
    return (
        episodes if group_lookup is None else with_tumour_group(episodes, group_lookup)
    )


def find_hot_patient_keys(
    referrals: DataFrame, staging_dfs: Collection[DataFrame]
) -> HotKeys:
    """Find the ``r_number`` values with too many referrals or staging rows to join directly."""
    if not staging_dfs:
        return NO_KEYS
    referral_key = KeyColumn(referrals, "r_number", MAX_AGGREGATED_INTERVALS)
    return find_hot_keys(
        referral_key, *(KeyColumn(df, "r_number", is_split=False) for df in staging_dfs)
    )


def with_episode_end(referrals: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the next referral time as the episode end; it is null for a patient's last referral."""
    start_column, end_column = EPISODE_BOUNDS.values()
    return with_next_timestamp(
        referrals,
        key="nhs_number",
        time=start_column,
        ties=["r_number"],
        name=end_column,
        hot=hot_keys,
    )


def with_oncology_referral(
    episodes: DataFrame, pathways: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join the latest oncology referral at or before the episode start, on the exact NHS number."""
    return asof_join(
        episodes,
        pathways.withColumnsRenamed(_ONCOLOGY_COLUMNS),
        key="nhs_number",
        left_time="rt_referral_date",
        right_time="oncology_referral_date",
        direction="backward",
        payload=[
            new for old, new in _ONCOLOGY_COLUMNS.items() if old in pathways.columns
        ],
        ties=["r_number"],
        hot=hot_keys,
    )


def with_milestones(
    episodes: DataFrame, staging_dfs: Mapping[Link, DataFrame], hot_keys: HotKeys
) -> DataFrame:
    """Add milestone columns by aggregating the given staging tables' events within each episode."""
    sources = []
    if Link.OWN_BOOKING in staging_dfs:
        booking_tasks = rt_events.completed_tasks(staging_dfs[Link.OWN_BOOKING])
        min_aggs = {"own_booking_date": (F.min, "booking_completed_date")}
        sources.append(EventSource(booking_tasks, "due_date", min_aggs))
    if Link.ECAD in staging_dfs:
        max_aggs = {"ecad_referral_date": (F.max, "ecad_date")}
        ecad_events = rt_events.ecads(staging_dfs[Link.ECAD])
        sources.append(
            EventSource(
                ecad_events, "ecad_date", max_aggs, lookback_days=ECAD_LOOKBACK_DAYS
            )
        )
    if Link.CT in staging_dfs:
        min_aggs = {"ct_date": (F.min, "ct_date")}
        sources.append(
            EventSource(rt_events.scans(staging_dfs[Link.CT]), "ct_date", min_aggs)
        )
    if Link.TREATMENT in staging_dfs:
        time_column = "first_treat_date"
        status_aggs = {
            "first_completed_treat_date": (F.min, only_if(IS_COMPLETED, time_column)),
            "first_cancelled_date": (F.min, only_if(IS_CANCELLED, time_column)),
            "next_treatment_date": (F.min, only_if(IS_PENDING, time_column)),
            "activity_note": (F.max, only_if(IS_PENDING, "activity_note")),
        }
        sources.append(
            EventSource(
                rt_events.treatments(staging_dfs[Link.TREATMENT]),
                time_column,
                status_aggs,
            )
        )
    if not sources:
        return episodes
    aggregated = aggregate_in_intervals(
        episodes, sources, key="r_number", hot=hot_keys, **EPISODE_BOUNDS
    )
    flags = {
        name: time_column
        for name, time_column in _PRESENCE_FLAGS.items()
        if time_column in aggregated.columns
    }
    return aggregated.withColumns(
        {name: flag(F.isnotnull(time_column)) for name, time_column in flags.items()}
    )


def tumour_groups(tables: Tables) -> DataFrame:
    """Map each referral ICD-10 prefix that falls in an included code range to its tumour group."""
    group_lookup = range_lookup(
        tables["rt_referral"].select(
            code_prefix("diagnosis_icd10").alias("icd_prefix")
        ),
        tables["icd_ranges"].filter("include_flag = 1"),
        code="icd_prefix",
        low="code_start",
        high="code_end",
        precedence=["priority", "tumour_group"],
    )
    return broadcast_if_small(group_lookup.select("icd_prefix", "tumour_group"))


def with_tumour_group(episodes: DataFrame, group_lookup: DataFrame) -> DataFrame:
    """Join the `tumour_groups` lookup, falling back to ``Missing ICD`` or ``Unmapped``."""
    fallback = F.expr("if(diagnosis_icd10 is null, 'Missing ICD', 'Unmapped')")
    joined = episodes.join(group_lookup, "icd_prefix", "left")
    return joined.withColumn("tumour_group", F.coalesce("tumour_group", fallback))


def _get_bookings_with_targets(
    staging_df: DataFrame, tables: Tables, link: Link
) -> DataFrame:
    bookings = rt_events.bookings(
        staging_df, lookups.load_categories(tables)
    ).selectExpr(
        "r_number",
        "nhs_number as booking_nhs_number",
        "rcr_category",
        "booking_completed_date",
    )
    if link is Link.URGENCY:
        bookings = bookings.groupBy("r_number", "rcr_category").agg(
            F.expr("count(*) as copies")
        )
    targets = lookups.targets(tables).select("rcr_category", "target_days")
    return bookings.join(targets, "rcr_category", "left")


def _link_by_national_id(tables: Tables, links: Link) -> DataFrame:
    staging_df = tables["rt_referral"]
    referrals = rt_events.referrals(staging_df)
    referral_key = KeyColumn(staging_df, "nhs_number")
    if not links & (Link.ONCOLOGY | Link.CLINIC):
        return with_episode_end(referrals, find_hot_keys(referral_key))
    intake = tables["oncology_intake"]

    def build_pathways() -> DataFrame:
        if Link.CLINIC in links:
            return oncology.first_clinics(intake, tables["oncology_clinic"])
        return oncology.dated_referrals(intake)

    hot_keys, pathways = run_concurrently(
        tables.spark,
        lambda: find_hot_keys(referral_key, KeyColumn(intake, "nhs_number")),
        lambda: tables.stored_or("fact_oncology_pathway", build_pathways),
    )
    return with_oncology_referral(
        with_episode_end(referrals, hot_keys), pathways, hot_keys
    )
