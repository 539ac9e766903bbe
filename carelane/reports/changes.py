"""Detect radiotherapy pathway changes between two snapshots of the staging tables.

Episodes and booking summaries are first compared separately. Each episode is then joined only to
the bookings for which the pair has changed, so the join cost scales with the size of the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import classify
from carelane.operators.hot_keys import KeyColumn, find_hot_keys, salted_left_join
from carelane.operators.intervals import MAX_AGGREGATED_INTERVALS
from carelane.operators.reshape import union_by_name
from carelane.plans import lookups, rt_events
from carelane.plans.rt_episodes import Link, build_linked_episodes
from carelane.plans.rt_events import EPISODE_KEY
from carelane.plans.rt_pathway import PATHWAY_KEY, status
from carelane.session import map_concurrently, materialize
from carelane.sources.tables import Tables

# A changed episode joins to every booking. An unchanged one joins to added or removed bookings
# and, if its status depends on the booking task, to those whose completion changed.
_EPISODE_CHANGE_SCOPES = """case
    when old is distinct from new then array('every')
    when old.if_done != old.if_open then array('presence', 'completion')
    else array('presence') end"""
_BOOKING_CHANGE_SCOPES = """case
    when old_done is null or new_done is null then array('every', 'presence')
    when old_done != new_done then array('every', 'completion')
    else array('every') end"""


def pathway_changes(before: Tables, after: Tables) -> DataFrame:
    """Return pathways that were added or removed, or whose status or next treatment changed."""
    snapshots = {"old": before, "new": after}
    episodes = materialize(
        _explode_change_scopes(_compare_episodes(snapshots), _EPISODE_CHANGE_SCOPES),
        "episodes",
    )
    bookings = _explode_change_scopes(
        _compare_bookings(snapshots), _BOOKING_CHANGE_SCOPES
    ).drop("r_number")
    hot = find_hot_keys(KeyColumn(episodes, "concern", MAX_AGGREGATED_INTERVALS))
    is_unbooked = "old_done is null and new_done is null"
    pairs = salted_left_join(episodes, bookings, "concern", "rt_referral_date", hot)

    def build_snapshot_expr(version: str, value: str, name: str) -> str:
        return f"if({version}_done is not null or {is_unbooked}, {value}, null) as {version}_{name}"

    diff = pairs.filter(f"concern.kind = 'every' or not ({is_unbooked})").selectExpr(
        *PATHWAY_KEY,
        *(
            build_snapshot_expr(v, f"if({v}_done, {v}.if_done, {v}.if_open)", "status")
            for v in snapshots
        ),
        *(
            build_snapshot_expr(v, f"{v}.next_treatment_date", "next_treatment")
            for v in snapshots
        ),
    )
    change_type = classify(
        {"added": "old_status is null", "removed": "new_status is null"}, "changed"
    )
    return diff.filter("coalesce(old_status, new_status) is not null").select(
        *PATHWAY_KEY, change_type.alias("change"), *diff.columns[len(PATHWAY_KEY) :]
    )


def _compare_episodes(snapshots: Mapping[str, Tables]) -> DataFrame:
    """Return each episode's ``old`` and ``new`` state for both completed and open booking tasks."""

    def build_episode_states(version: str) -> DataFrame:
        statuses = status(F.lit(True)).alias("if_done"), status(F.lit(False)).alias(
            "if_open"
        )
        episodes = build_linked_episodes(snapshots[version], Link.TREATMENT)
        return episodes.select(
            *EPISODE_KEY, F.struct(*statuses, "next_treatment_date").alias(version)
        )

    combined = union_by_name(
        map_concurrently(snapshots["old"].spark, build_episode_states, snapshots)
    )
    return combined.groupBy(*EPISODE_KEY).agg(
        *(F.max(version).alias(version) for version in snapshots)
    )


def _compare_bookings(snapshots: Mapping[str, Tables]) -> DataFrame:
    """Return each booking summary's completion flag per snapshot, or null where it is absent.

    A patient without bookings is treated as having one incomplete booking with a null NHS number.
    """
    combined = union_by_name(
        rt_events.bookings(
            tables["rt_booking"], lookups.load_categories(tables)
        ).selectExpr(
            "r_number",
            "nhs_number as booking_nhs_number",
            f"booking_completed_date is not null as {version}_done",
        )
        for version, tables in snapshots.items()
    ).filter("r_number is not null")
    unbooked = combined.groupBy("r_number").agg(
        *(
            F.expr(f"if(count({version}_done) = 0, false, null) as {version}_done")
            for version in snapshots
        )
    )
    return (
        union_by_name(
            [combined, unbooked.filter("coalesce(old_done, new_done) is not null")]
        )
        .groupBy("r_number", "booking_nhs_number")
        .agg(
            *(
                F.max(f"{version}_done").alias(f"{version}_done")
                for version in snapshots
            )
        )
    )


def _explode_change_scopes(df: DataFrame, scopes_expr: str) -> DataFrame:
    exploded = df.withColumn("kind", F.explode(F.expr(scopes_expr)))
    return exploded.withColumn("concern", F.struct("r_number", "kind")).drop("kind")
