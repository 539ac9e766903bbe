"""Monitor compliance with the 31-day standard from the referral and treatment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelane.functions.rules import only_if
from carelane.functions.times import add_days, elapsed_days
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.lookup import get_distinct_keys, semi_join_keys
from carelane.operators.timeline import asof_join
from carelane.plans import rt_events
from carelane.plans.rt_events import EPISODE_KEY
from carelane.session import materialize
from carelane.sources.partitions import month_partition, collect_month_partitions
from carelane.sources.warehouse import Change, Warehouse
from carelane.standards import RT_REFERRAL_STANDARD_DAYS
from carelane.streaming.runner import follow

WAITS = "referral_to_treatment"

_TREATMENTS = "live_completed_treatments"

# A treatment can match referrals made up to this many days earlier.
_MATCH_WINDOW_DAYS = RT_REFERRAL_STANDARD_DAYS + 1
_LONGEST_MONTH, _SHORTEST_MONTH = 31, 28


def follow_waits(
    referrals: DataFrame,
    treatments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `WAITS` with each referral's first completed treatment within the standard.

    Referrals and treatments may arrive in either order, with any delay between them.
    """
    completed_df = rt_events.treatments(treatments).filter(rt_events.IS_COMPLETED)
    events_df = referrals.selectExpr(
        "r_number", "rt_referral_date as time", "true as is_referral"
    )
    events_df = events_df.union(
        completed_df.selectExpr("r_number", "first_treat_date", "false")
    ).dropna()
    return follow(WAITS, events_df, warehouse, _update_waits, every)


def match_timely_treatments(referrals: DataFrame, treatments: DataFrame) -> DataFrame:
    """Join each distinct referral to the first ``treated_at`` that meets the standard, if any."""
    matched_df = asof_join(
        referrals.select(*EPISODE_KEY).distinct(),
        treatments,
        key="r_number",
        left_time="rt_referral_date",
        right_time="treated_at",
        direction="forward",
        payload=["treated_at"],
        hot=find_hot_keys(
            KeyColumn(referrals, "r_number"), KeyColumn(treatments, "r_number")
        ),
    )
    wait_days = elapsed_days("rt_referral_date", "treated_at")
    meets_standard = F.isnotnull("treated_at") & (
        wait_days <= RT_REFERRAL_STANDARD_DAYS
    )
    return matched_df.withColumns(
        {
            "treated_at": only_if(meets_standard, "treated_at"),
            "days_to_treatment": only_if(meets_standard, wait_days),
            "within_31_days": meets_standard,
        }
    )


def _update_waits(events: DataFrame, change: Change) -> None:
    referrals_df = events.filter("is_referral").selectExpr(
        "r_number", "time as rt_referral_date"
    )
    new_treatments_df = events.filter("not is_referral").selectExpr(
        "r_number", "time as treated_at"
    )
    treatments_df = change.append(
        _TREATMENTS, new_treatments_df, month_partition("treated_at")
    )
    partition_col = month_partition("rt_referral_date")
    if WAITS not in change.base:
        change.append(
            WAITS, match_timely_treatments(referrals_df, treatments_df), partition_col
        )
        return
    patient_keys_df = get_distinct_keys(events, "r_number")
    existing_df = semi_join_keys(
        change.base.read(WAITS, _collect_nearby_months(events, _MATCH_WINDOW_DAYS, 0)),
        patient_keys_df,
    )
    referrals_df = materialize(
        referrals_df.union(existing_df.select(*EPISODE_KEY)), "referrals"
    )
    treatment_months = _collect_nearby_months(
        events, _MATCH_WINDOW_DAYS + _LONGEST_MONTH, _LONGEST_MONTH + _MATCH_WINDOW_DAYS
    )
    treatments_df = semi_join_keys(
        change.view.read(_TREATMENTS, treatment_months), patient_keys_df
    )
    change.patch(
        WAITS,
        match_timely_treatments(referrals_df, treatments_df),
        EPISODE_KEY,
        partition_col,
    )


def _collect_nearby_months(
    events: DataFrame, days_before: int, days_after: int
) -> set[str]:
    offsets = [*range(-days_before, days_after, _SHORTEST_MONTH), days_after]
    return collect_month_partitions(
        events, *(add_days("time", days) for days in offsets)
    )
