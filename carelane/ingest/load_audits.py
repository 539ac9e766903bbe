"""Load dry runs: the inserts, updates, deletes and ignored corrections in the latest extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.ingest.extracts import Extract, get_deduplicated_records, newest_extracts
from carelane.ingest.loads import plan_load, with_action
from carelane.ingest.rules import (
    ACTIVITY_FEEDS,
    DELETING_FEEDS,
    KEYED_FEEDS,
    MERGE_RULES,
)
from carelane.operators.merge import find_deleted_rows
from carelane.operators.reshape import create_local_dataframe, union_by_name
from carelane.session import map_concurrently
from carelane.sources.layouts import ACTIVITY_ID, LAYOUTS
from carelane.sources.schemas import parse_schema
from carelane.sources.tables import Tables

_DELETIONS_SCHEMA = parse_schema(
    "feed activity_instance_id r_number event_time:time appointment_status"
)
_CORRECTIONS_SCHEMA = parse_schema(
    "feed activity_instance_id column_name staged_value extract_value"
)


def count_load_actions(tables: Tables, clock: RunClock) -> DataFrame:
    """Count the rows that each keyed feed's load would read, insert, update and delete."""
    files_df = tables["extract_files"]
    extracts = newest_extracts(files_df, KEYED_FEEDS)

    def count_feed_actions(feed: str) -> DataFrame:
        if extract := extracts.get(feed):
            records_read = extract.records
            plan_df = plan_load(tables[feed], extract, clock)
        else:
            records_read = 0
            plan_df = with_action(tables[feed], "untouched")
        return plan_df.selectExpr(
            f"'{feed}' as feed",
            f"bigint({records_read}) as records_read",
            "count_if(action != 'inserted') as rows_before",
            "count_if(action = 'inserted') as inserted",
            "count_if(action = 'changed') as changed",
            "count_if(action = 'deleted') as deleted",
            "count_if(action != 'deleted') as rows_after",
        )

    return union_by_name(
        map_concurrently(tables.spark, count_feed_actions, KEYED_FEEDS)
    )


def find_pending_deletions(tables: Tables, clock: RunClock) -> DataFrame:
    """Return staged appointments removed at the source, which the next loads would delete."""
    files_df = tables["extract_files"]

    def find_deletions(extract: Extract) -> DataFrame:
        feed = extract.feed
        rule = MERGE_RULES[extract.feed]
        deleted_df = find_deleted_rows(
            tables[feed],
            get_deduplicated_records([extract]),
            rule.key,
            rule.expected(clock),
        )
        labelled_df = deleted_df.withColumns(
            {"feed": F.lit(feed), "event_time": F.col(rule.event_time)}
        )
        return labelled_df.select(*_DELETIONS_SCHEMA.names)

    extracts = [
        extract
        for extract in newest_extracts(files_df, DELETING_FEEDS).values()
        if extract.deletes
    ]
    dfs = map_concurrently(tables.spark, find_deletions, extracts)
    return (
        union_by_name(dfs)
        if dfs
        else create_local_dataframe(tables.spark, [], _DELETIONS_SCHEMA)
    )


def find_ignored_corrections(tables: Tables) -> DataFrame:
    """Return changed values in the latest extracts for columns that a merge never overwrites."""
    files_df = tables["extract_files"]

    def find_corrections(extract: Extract) -> DataFrame:
        return _find_discarded_values(
            tables[extract.feed], get_deduplicated_records([extract]), extract.feed
        )

    extracts = [
        extract
        for extract in newest_extracts(files_df, ACTIVITY_FEEDS).values()
        if extract.accepted
    ]
    dfs = map_concurrently(tables.spark, find_corrections, extracts)
    return (
        union_by_name(dfs)
        if dfs
        else create_local_dataframe(tables.spark, [], _CORRECTIONS_SCHEMA)
    )


def _find_discarded_values(
    staged_df: DataFrame, records_df: DataFrame, feed: str
) -> DataFrame:
    layout = LAYOUTS[feed]
    excluded_columns = (ACTIVITY_ID, *MERGE_RULES[feed].overwrite)

    def build_comparison_sql(column: str) -> str:
        value_template = (
            "left(string({}), 19)" if column in layout.time_columns else "{}"
        )
        old, new = f"staged.{column}", f"record.{column}"
        return f"""struct(
            '{column}' as column_name,
            {value_template.format(old)} as staged_value,
            {value_template.format(new)} as extract_value,
            {new} is not null and {new} is distinct from {old} as discarded)"""

    comparisons_sql = ", ".join(
        build_comparison_sql(column)
        for column in layout.columns
        if column not in excluded_columns
    )
    return (
        staged_df.alias("staged")
        .join(records_df.alias("record"), ACTIVITY_ID)
        .selectExpr(
            f"'{feed}' as feed", ACTIVITY_ID, f"inline(array({comparisons_sql}))"
        )
        .filter("discarded")
        .drop("discarded")
    )
