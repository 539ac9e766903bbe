"""Checks for staged data issues that exclude events from pathways or distort waiting times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import classify, only_if
from carelane.operators.hot_keys import (
    HotKeys,
    KeyColumn,
    find_hot_keys,
    salted_left_join,
)
from carelane.operators.intervals import EventSource, aggregate_in_intervals
from carelane.operators.reshape import union_by_name
from carelane.operators.timeline import running_aggregate_join
from carelane.plans import rt_events
from carelane.plans.rt_episodes import (
    EPISODE_BOUNDS,
    Link,
    find_hot_patient_keys,
    build_linked_episodes,
)
from carelane.plans.rt_events import EPISODE_KEY
from carelane.plans.rt_pathway import filter_reportable
from carelane.sources.layouts import ACTIVITY_ID
from carelane.sources.tables import Tables
from carelane.standards import ECAD_LOOKBACK_DAYS

# Start and end columns of the stages whose milestones can be recorded out of order.
_ORDERED_STAGES = {
    "clinic booking to clinic": ("oncology_booking_date", "oncology_clinic_date"),
    "clinic to referral": ("oncology_clinic_date", "rt_referral_date"),
    "referral to booking": ("rt_referral_date", "own_booking_date"),
    "booking to scan": ("own_booking_date", "ct_date"),
    "scan to treatment": ("ct_date", "first_completed_treat_date"),
    "ECAD to treatment": ("ecad_referral_date", "first_completed_treat_date"),
}


def unlinked_events(tables: Tables) -> DataFrame:
    """Return the ECADs, scans and treatments that match no episode, with the reason.

    An event falls within an episode if and only if it precedes the latest end among the episodes
    started by then. A running maximum checks this without a range join of events to episodes.
    """
    sources = {
        "ecad": (rt_events.ecads(tables["rt_ecad"]), "ecad_date", ECAD_LOOKBACK_DAYS),
        "ct": (rt_events.scans(tables["rt_ct"]), "ct_date", 0),
        "treat": (rt_events.treatments(tables["rt_treat"]), "first_treat_date", 0),
    }
    events = union_by_name(
        df.selectExpr(
            f"'{event_type}' as event_type",
            ACTIVITY_ID,
            "r_number",
            f"{time_col} as event_time",
            f"{time_col} + interval {lookback_days} days as referred_by",
        )
        for event_type, (df, time_col, lookback_days) in sources.items()
    )
    referrals = tables["rt_referral"].filter("rt_referral_date is not null")
    hot = find_hot_keys(KeyColumn(events, "r_number"), KeyColumn(referrals, "r_number"))
    episodes = build_linked_episodes(tables, Link.NOTHING)
    unlinked = hot.route(
        "r_number", [events, episodes, referrals], _find_events_outside_episodes
    )
    reason_rules = {
        "no patient id": "r_number is null",
        "no referral": "referred is null",
    }
    reason = classify(reason_rules, "outside episodes").alias("reason")
    return unlinked.select("event_type", ACTIVITY_ID, "r_number", "event_time", reason)


def _find_events_outside_episodes(
    hot: HotKeys, events: DataFrame, episodes: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Return unlinked events with a ``referred`` flag, looking up hot keys once per timestamp."""
    lookup_cols = ("r_number", "event_time", "referred_by")
    with_latest_end = running_aggregate_join(
        events.select(*lookup_cols).distinct() if hot else events,
        episodes,
        key="r_number",
        left_time="referred_by",
        right_time="rt_referral_date",
        direction="backward",
        extreme=F.max,
        value="struct(next_rt_referral_date is null as open, next_rt_referral_date as end)",
        name="furthest",
        hot=hot,
    )
    outside_episodes = with_latest_end.filter(
        "(furthest.open or furthest.end > event_time) is not true"
    )
    patients = referrals.selectExpr("r_number", "true as referred").distinct()
    unlinked = salted_left_join(
        outside_episodes.drop("furthest"), patients, "r_number", "event_time", hot
    )
    if not hot:
        return unlinked
    # Join on a struct for null-safe matching; plain columns would not match on a null ID.
    unlinked_keys = unlinked.select(F.struct(*lookup_cols).alias("moment"), "referred")
    return (
        events.withColumn("moment", F.struct(*lookup_cols))
        .join(unlinked_keys, "moment")
        .drop("moment")
    )


def out_of_order_milestones(tables: Tables) -> DataFrame:
    """Return the milestone pairs recorded out of order in treated or booked episodes.

    Uses the episode's own booking. The pathways show the patient's first booking, which would
    produce a false positive for every returning patient.
    """
    links = Link.OWN_BOOKING | Link.ECAD | Link.CT | Link.TREATMENT | Link.CLINIC
    stage_structs = ", ".join(
        f"struct('{stage}' as stage, {start_col} as start_time, {end_col} as end_time)"
        for stage, (start_col, end_col) in _ORDERED_STAGES.items()
    )
    return (
        filter_reportable(build_linked_episodes(tables, links))
        .selectExpr(*EPISODE_KEY, f"inline(array({stage_structs}))")
        .filter("end_time < start_time")
    )


def cancelled_ecads_in_use(tables: Tables) -> DataFrame:
    """Return episodes whose target runs from a cancelled ECAD, with the latest uncancelled ECAD.

    The pathways exclude only the exact status ``Cancelled``, but loads write it in upper case.
    """
    ecads = rt_events.ecads(tables["rt_ecad"])
    uncancelled_date = only_if(
        "(appointment_status ilike '%cancel%') is not true", "ecad_date"
    )
    measures = {
        "ecad_in_use": (F.max, "ecad_date"),
        "uncancelled_ecad": (F.max, uncancelled_date),
    }
    episode_ecads = aggregate_in_intervals(
        build_linked_episodes(tables, Link.NOTHING).select(
            "r_number", *EPISODE_BOUNDS.values()
        ),
        [EventSource(ecads, "ecad_date", measures, ECAD_LOOKBACK_DAYS)],
        key="r_number",
        hot=find_hot_patient_keys(tables["rt_referral"], [tables["rt_ecad"]]),
        **EPISODE_BOUNDS,
    )
    return episode_ecads.filter("ecad_in_use is distinct from uncancelled_ecad").drop(
        EPISODE_BOUNDS["end"]
    )
