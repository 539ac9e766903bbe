"""Reconstruct a staging table's change history from a sequence of extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.rules import classify, only_if
from carelane.functions.times import calendar_days, timestamp_ntz_literal
from carelane.ingest.extracts import (
    Extract,
    validate_extracts,
    get_deduplicated_records,
    list_extracts,
)
from carelane.ingest.rules import MERGE_RULES, REFERRAL_KEY
from carelane.operators.merge import get_rows_to_insert, build_version_history
from carelane.operators.reshape import union_by_name
from carelane.sources.csv_files import FILE_ORDER
from carelane.sources.layouts import ACTIVITY_ID


def build_staging_history(
    staging_df: DataFrame, extracts: Sequence[Extract]
) -> DataFrame:
    """Build a staging table's version history by replaying its feed's validated extracts.

    Step ``n`` is the n-th extract, loaded with its extraction date as the reporting date.
    See `build_version_history`.
    """
    initial_versions = staging_df.selectExpr("*", "0 as step", "int(null) as ended_at")
    accepted = [extract for extract in extracts if extract.accepted]
    if not accepted:
        return initial_versions
    step = F.array_position(_step_times(extracts), F.col("extracted_at")).cast("int")
    records = get_deduplicated_records(accepted).withColumn("step", step)
    rule = MERGE_RULES.get(accepted[0].feed)
    if not rule:
        inserts = get_rows_to_insert(
            staging_df, records, REFERRAL_KEY, ["step", *FILE_ORDER]
        )
        return union_by_name(
            [initial_versions, inserts.select(*staging_df.columns, "step")]
        )
    delete_scopes = {
        step_number: rule.expected(RunClock.at(extract.extracted_at))
        for step_number, extract in enumerate(extracts, start=1)
        if extract.deletes
    }
    return build_version_history(
        staging_df, records, rule.key, rule.overwrite, delete_scopes
    )


def find_reschedules(staging_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return each change that rescheduled, unscheduled or deleted a dated treatment appointment."""
    extracts = validate_extracts(files, list_extracts(files, ["rt_treat"]))
    next_version = F.lead(F.struct("step", "first_treat_date")).over(
        Window.partitionBy(ACTIVITY_ID).orderBy("step")
    )
    change_rules = {
        "removed": "following.step is distinct from ended_at",
        "postponed": "new_time > old_time",
        "brought forward": "new_time < old_time",
    }
    return (
        build_staging_history(staging_df, extracts)
        .withColumns({"following": next_version, "old_time": F.col("first_treat_date")})
        .withColumn(
            "new_time",
            only_if("following.step = ended_at", "following.first_treat_date"),
        )
        .filter(
            "ended_at is not null and old_time is not null and not old_time <=> new_time"
        )
        .select(
            ACTIVITY_ID,
            F.element_at(_step_times(extracts), F.col("ended_at")).alias(
                "extracted_at"
            ),
            "r_number",
            classify(change_rules, "undated").alias("change"),
            "old_time",
            "new_time",
            calendar_days("old_time", "new_time").alias("days_moved"),
        )
    )


def _step_times(extracts: Sequence[Extract]) -> Column:
    timestamps = (timestamp_ntz_literal(extract.extracted_at) for extract in extracts)
    return F.array(*timestamps).cast("array<timestamp_ntz>")
