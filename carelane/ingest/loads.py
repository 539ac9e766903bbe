"""Atomic loads of one extract or one set of workbooks into a staging table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.times import timestamp_ntz_literal
from carelane.ingest.extracts import Extract, get_deduplicated_records, newest_extracts
from carelane.ingest.rules import MERGE_RULES, REFERRAL_KEY
from carelane.operators.merge import ACTIONS, get_rows_to_insert, upsert
from carelane.operators.ranking import assert_unique
from carelane.operators.reshape import union_by_name
from carelane.session import materialize
from carelane.sources import workbooks
from carelane.sources.csv_files import FILE_ORDER
from carelane.sources.partitions import (
    repartition_by_month,
    in_month_partitions,
    month_partition,
    collect_month_partitions,
)
from carelane.sources.tables import Tables
from carelane.sources.warehouse import UNPARTITIONED, Change

log = logging.getLogger(__name__)

CLINIC = "oncology_clinic"

# Log table of every workbook a load has opened, with its record count or error.
WORKBOOK_LOG = "clinic_workbook_log"


class LoadError(RuntimeError):
    """A feed has no extract, or its newest extract cannot be loaded."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a staging table load, and the reason any input was skipped."""

    table: str
    records_read: int = 0
    inserted: int = 0
    changed: int = 0
    confirmed: int = 0
    deleted: int = 0
    problem: str | None = None

    def __str__(self) -> str:
        retained_count = self.inserted + self.changed + self.confirmed
        summary = (
            f"{self.records_read} records read, {retained_count} kept; {self.inserted} rows inserted,"
            f" {self.changed} changed, {self.deleted} deleted"
        )
        return f"{summary}; {self.problem}" if self.problem else summary


def require_extract(extracts: Mapping[str, Extract], feed: str) -> Extract:
    """Return the feed's entry from `newest_extracts`; raise `LoadError` if it has none."""
    if feed not in extracts:
        raise LoadError(f"feed {feed} has no extract")
    return extracts[feed]


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Add a constant ``action`` column."""
    return df.withColumn("action", F.lit(action))


def plan_load(staged_df: DataFrame, extract: Extract, clock: RunClock) -> DataFrame:
    """Return the staging table with the extract applied and each row tagged with its ``action``.

    Deleted rows are included. Nothing is written, so this also serves as a dry run.
    """
    if not extract.accepted:
        return with_action(staged_df, "untouched")
    records_df = get_deduplicated_records([extract])
    if extract.feed in MERGE_RULES:
        return _plan_merge(staged_df, records_df, extract, clock)
    if extract.feed == CLINIC:
        audit_columns = {
            "record_source": F.lit(None).cast("string"),
            "load_timestamp": clock.stamp(),
        }
        return _plan_append(staged_df, records_df.withColumns(audit_columns))
    return _plan_append(
        staged_df, get_rows_to_insert(staged_df, records_df, REFERRAL_KEY, FILE_ORDER)
    )


def load_extract(
    change: Change, staged_df: DataFrame, extract: Extract, clock: RunClock
) -> LoadReport:
    """Load an extract into its staging table; a rejected extract leaves the rows unchanged.

    The initial load copies the table into the warehouse. Later loads append, or rewrite the
    affected month partitions.
    """
    feed, counts = extract.feed, {}
    if feed in MERGE_RULES and extract.accepted:
        counts = _merge_month_partitions(change, staged_df, extract, clock)
    elif extract.accepted or feed not in change.base:
        counts = _create_or_append(change, feed, plan_load(staged_df, extract, clock))
    return _log_report(
        LoadReport(feed, extract.records, problem=extract.problem, **counts)
    )


def load_newest(
    change: Change, tables: Tables, feed: str, clock: RunClock
) -> LoadReport:
    """Load the feed's latest extract; raise `LoadError` if it has none."""
    extract = require_extract(newest_extracts(tables["extract_files"], [feed]), feed)
    return load_extract(change, tables[feed], extract, clock)


def load_newest_workbooks(
    change: Change, tables: Tables, clock: RunClock
) -> LoadReport:
    """Append the workbooks with the latest extraction time; having none is not an error."""
    files_df = workbooks.workbook_files(tables["clinic_workbooks"])
    batches_df = files_df.groupBy("extracted_at").agg(F.min("path"), F.max("path"))
    latest_batch = batches_df.orderBy(F.desc("extracted_at")).first()
    if latest_batch is None:
        _create_or_append(change, CLINIC, with_action(tables[CLINIC], "untouched"))
        return _log_report(
            LoadReport(CLINIC, problem="skipped, as there is no workbook")
        )
    extracted_at, *path_bounds = latest_batch
    latest_files_df = files_df.filter(
        F.col("path").between(*path_bounds)
        & (files_df.extracted_at == timestamp_ntz_literal(extracted_at))
    )
    return load_workbooks(change, tables[CLINIC], latest_files_df, clock.stamp())


def load_workbooks(
    change: Change, staged_df: DataFrame, files_df: DataFrame, load_timestamp: Column
) -> LoadReport:
    """Append records from the workbooks that have not been loaded yet.

    The records and the workbook log are committed atomically, so no workbook is loaded twice.
    An invalid workbook is only logged, and is retried if it is passed in again.
    """
    if WORKBOOK_LOG in change.base:
        loaded_df = change.base.read(WORKBOOK_LOG).filter("problem is null")
        files_df = files_df.join(loaded_df, ["path", "extracted_at"], "left_anti")
    unpacked_df, error_message = open_workbooks(files_df)
    records_df = workbooks.workbook_records(unpacked_df).withColumn(
        "load_timestamp", load_timestamp
    )
    counts = _create_or_append(change, CLINIC, _plan_append(staged_df, records_df))
    by_workbook = unpacked_df.groupBy("path", "extracted_at", "problem")
    change.append(
        WORKBOOK_LOG, by_workbook.agg(F.expr("sum(array_size(sheet.rows)) as records"))
    )
    return _log_report(
        LoadReport(CLINIC, counts["inserted"], problem=error_message, **counts)
    )


def open_workbooks(files_df: DataFrame) -> tuple[DataFrame, str | None]:
    """Unpack and materialize the workbooks; also return an error message if any are invalid."""
    observation = Observation()
    observed_df = workbooks.unpack_workbooks(files_df).observe(
        observation,
        F.expr("count(problem) as number"),
        F.expr("min(path || ': ' || problem) as example"),
    )
    unpacked_df = materialize(observed_df, "workbooks")
    if not observation.get["number"]:
        return unpacked_df, None
    error_message = "{number} workbooks are not usable, such as {example}".format(
        **observation.get
    )
    log.warning(error_message)
    return unpacked_df, error_message


def _plan_append(staged_df: DataFrame, new_df: DataFrame) -> DataFrame:
    inserted_df = with_action(new_df.select(*staged_df.columns), "inserted")
    return with_action(staged_df, "untouched").union(inserted_df)


def _plan_merge(
    staged_df: DataFrame, records_df: DataFrame, extract: Extract, clock: RunClock
) -> DataFrame:
    rule = MERGE_RULES[extract.feed]
    in_deletion_window = rule.expected(clock) if extract.deletes else None
    return upsert(
        staged_df,
        assert_unique(records_df, rule.key),
        rule.key,
        rule.overwrite,
        in_deletion_window,
    )


def _create_or_append(change: Change, table: str, plan_df: DataFrame) -> dict[str, int]:
    if table in change.base:
        plan_df = plan_df.filter("action = 'inserted'")
    return _write_and_count_actions(plan_df, lambda df: change.append(table, df))


def _merge_month_partitions(
    change: Change, staged_df: DataFrame, extract: Extract, clock: RunClock
) -> dict[str, int]:
    """Merge the extract into the month partitions affected by inserts, updates or deletes.

    Other partitions are only scanned. Unpartitioned rows from unaffected months are copied into
    their month partitions without a shuffle.
    """
    feed = extract.feed
    rule = MERGE_RULES[extract.feed]
    records_df = get_deduplicated_records([extract]).select(*staged_df.columns)
    keys_df = extract.parsed.select(rule.key).distinct()
    affected_dfs = [extract.parsed, staged_df.join(keys_df, rule.key, "left_semi")]
    if extract.deletes:
        affected_dfs.append(staged_df.filter(rule.expected(clock)))
    months = collect_month_partitions(union_by_name(affected_dfs), rule.event_time) | {
        UNPARTITIONED
    }
    partition_expr = month_partition(rule.event_time)
    if feed in change.base:
        staged_df = change.base.read(feed, months)
    is_affected = in_month_partitions(rule.event_time, months)
    merged_df = _plan_merge(staged_df.filter(is_affected), records_df, extract, clock)
    plan_df = repartition_by_month(merged_df, rule.event_time)
    if feed not in change.base or UNPARTITIONED in change.base.folders(feed).values():
        plan_df = plan_df.unionByName(
            with_action(staged_df.filter(~is_affected), "untouched")
        )
    return _write_and_count_actions(
        plan_df, lambda df: change.replace_partitions(feed, df, partition_expr, months)
    )


def _write_and_count_actions(
    plan_df: DataFrame, write: Callable[[DataFrame], object]
) -> dict[str, int]:
    """Write the rows not marked as deleted, counting rows per ``action`` in the same pass."""
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if(action = '{action}') as {action}") for action in ACTIONS
    ]
    write(
        plan_df.observe(observation, *count_exprs)
        .filter("action != 'deleted'")
        .drop("action")
    )
    return {
        action: count
        for action, count in observation.get.items()
        if action != "untouched"
    }


def _log_report(report: LoadReport) -> LoadReport:
    log.info("%s: %s", report.table, report)
    return report
