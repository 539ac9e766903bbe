"""Backfill missed days by running a refresh as of each day and snapshotting its fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.ingest.extracts import Extract, newest_extracts
from carelane.ingest.rules import KEYED_FEEDS
from carelane.jobs.refresh import FeedFailed, refresh
from carelane.operators.reshape import create_local_dataframe, union_by_name
from carelane.plans.catalog import FACTS, publish_models
from carelane.session import run_concurrently
from carelane.sources.schemas import parse_schema
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Snapshot, Warehouse

BACKFILL_LOG = "backfill_log"

_LOG_SCHEMA = parse_schema("run_time:time outcome failed_feed")

# Marker keys for the last processed day, and the commit and run time of the last successful day.
_COMPLETED_UNTIL_KEY = "backfill:done_until"
_LAST_SUCCESS_COMMIT_KEY = "backfill:good_commit"
_LAST_SUCCESS_RUN_TIME_KEY = "backfill:good_run_time"

# The columns of each fact table whose values are counted in the daily trend.
_MEASURES = {
    "fact_oncology_pathway": ["patient_group", "clinic_rag"],
    "fact_rt_pathway": ["rt_pathway_status", "operational_risk_group"],
    "fact_rt_machine_capacity": ["capacity_status"],
}


def backfill(
    inputs: Tables,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    run_at: time = time(6),
) -> None:
    """Run a refresh for each day in order, using the files extracted by that day's run time.

    A missing or rejected extract fails its day once the preceding feeds are loaded, and the
    backfill continues with the next day. A day's snapshots, log row and progress marker are
    committed atomically, so a restart neither skips nor duplicates work. Staging cannot be rolled
    back, so days up to the last processed one are skipped. The models from the last successful
    day remain published.
    """
    completed_until = warehouse.snapshot().marks.get(_COMPLETED_UNTIL_KEY, "")
    pending_days = [
        day for day in _days(first_day, last_day) if str(day) > completed_until
    ]
    clocks = [RunClock.at(datetime.combine(day, run_at)) for day in pending_days]
    extracts = None
    for clock, next_clock in zip_longest(clocks, clocks[1:]):
        # Reading extracts modifies no tables, so prefetch the next day's while this day runs.
        _, extracts = run_concurrently(
            inputs.spark,
            partial(_backfill_day, inputs, warehouse, clock, extracts),
            partial(_extracts_as_of, inputs, next_clock),
        )
    if _LAST_SUCCESS_COMMIT_KEY in (markers := warehouse.snapshot().marks):
        clock = RunClock.at(datetime.fromisoformat(markers[_LAST_SUCCESS_RUN_TIME_KEY]))
        publish_models(
            inputs.over(warehouse.snapshot(markers[_LAST_SUCCESS_COMMIT_KEY])), clock
        )


def snapshot_name(fact_table: str, day: date) -> str:
    """Return the name of the fact table's snapshot taken after the given day's refresh."""
    return f"{fact_table}_{day:%Y%m%d}"


def build_daily_trend(stored: Snapshot, first_day: date, last_day: date) -> DataFrame:
    """Return daily row counts per reporting label, or the failing feed for days that failed."""
    failures_df = stored.read(BACKFILL_LOG).filter("outcome = 'failed'")
    failures_df = failures_df.selectExpr(
        "date(run_time)", "outcome", "failed_feed", "0L"
    )
    count_dfs = (
        stored.read(snapshot_name(fact_table, day))
        .withColumn("run_date", F.lit(day))
        .unpivot("run_date", measures, "measure", "label")
        .groupBy("run_date", "measure", "label")
        .count()
        for day in _days(first_day, last_day)
        for fact_table, measures in _MEASURES.items()
        if snapshot_name(fact_table, day) in stored
    )
    columns = "run_date", "measure", "label", "row_count"
    trend_df = union_by_name(df.toDF(*columns) for df in (failures_df, *count_dfs))
    return trend_df.filter(F.col("run_date").between(first_day, last_day))


def _backfill_day(
    inputs: Tables,
    warehouse: Warehouse,
    clock: RunClock,
    extracts: Mapping[str, Extract] | None,
) -> None:
    failed_feed = None
    try:
        as_of_inputs = replace(inputs, until=clock.run_time)
        refresh(
            as_of_inputs, warehouse, clock, load_until_failure=True, extracts=extracts
        )
    except FeedFailed as failure:
        failed_feed = failure.feed
    log_entry = clock.run_time, "failed" if failed_feed else "completed", failed_feed
    with warehouse.change() as change:
        if not failed_feed:
            for fact_table in FACTS:
                change.keep_as(snapshot_name(fact_table, clock.today), fact_table)
            change.marks[_LAST_SUCCESS_COMMIT_KEY] = change.base.number
            change.marks[_LAST_SUCCESS_RUN_TIME_KEY] = str(clock.run_time)
        change.append(
            BACKFILL_LOG, create_local_dataframe(inputs.spark, [log_entry], _LOG_SCHEMA)
        )
        change.marks[_COMPLETED_UNTIL_KEY] = str(clock.today)


def _extracts_as_of(
    inputs: Tables, clock: RunClock | None
) -> dict[str, Extract] | None:
    if clock is None:
        return None
    return newest_extracts(
        replace(inputs, until=clock.run_time)["extract_files"], KEYED_FEEDS
    )


def _days(first_day: date, last_day: date) -> list[date]:
    if last_day < first_day:
        raise ValueError("the last day is before the first")
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
