"""Discover and validate extracts, and deduplicate their records.

An extract is the set of a feed's files that share an ``extracted_at``. The files are parsed once
into a table used for both validation and loading. Only per-extract summary rows are collected to
the driver, regardless of the number of files and records.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.times import timestamp_ntz_literal
from carelane.ingest.records import clean_records, keyed_intake_records
from carelane.ingest.rules import DELETING_FEEDS, MERGE_RULES
from carelane.operators.ranking import first_per_key, keep_latest, count_by_key
from carelane.session import map_concurrently, materialize
from carelane.sources import csv_files
from carelane.sources.layouts import LAYOUTS

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Extract:
    """Metadata for one extract; `validate_extracts` populates the content-dependent fields.

    ``parsed`` holds the records of all extracts of this feed that were validated in the same call.
    """

    feed: str
    extracted_at: datetime
    files: int
    first_path: str
    last_path: str
    records: int = 0
    absent_columns: tuple[str, ...] = ()
    has_ids: bool = False
    problem: str | None = None
    parsed: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def accepted(self) -> bool:
        """Whether the extract has no validation error and can be loaded."""
        return self.problem is None

    @property
    def deletes(self) -> bool:
        """Whether loading it deletes rows. An empty extract does not imply an empty source."""
        return self.accepted and self.has_ids and self.feed in DELETING_FEEDS


def list_extracts(files: DataFrame, feeds: Sequence[str]) -> list[Extract]:
    """List extracts, oldest first within each feed, without reading file contents."""
    return sorted(
        Extract(*row) for row in _aggregate_file_listing(files, feeds).collect()
    )


def newest_extracts(files: DataFrame, feeds: Sequence[str]) -> dict[str, Extract]:
    """Validate and return the latest extract for each feed that has one."""
    latest_df = first_per_key(
        _aggregate_file_listing(files, feeds), ["feed"], [F.desc("extracted_at")]
    )
    extracts = validate_extracts(files, [Extract(*row) for row in latest_df.collect()])
    return {extract.feed: extract for extract in extracts}


def filter_extract_files(files: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Return the files that belong to the given extracts."""
    predicate = F.lit(False)
    for feed, group in _group_by_feed(extracts).items():
        # Parquet predicate pushdown works on a path range, but not on timestamp_ntz.
        path_range = min(extract.first_path for extract in group), max(
            extract.last_path for extract in group
        )
        timestamps = [timestamp_ntz_literal(extract.extracted_at) for extract in group]
        predicate |= (
            (F.col("feed") == feed)
            & F.col("path").between(*path_range)
            & F.col("extracted_at").isin(*timestamps)
        )
    return csv_files.filter_feed_files(
        files.filter(predicate), list(_group_by_feed(extracts))
    )


def summarise_extracts(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return one row per extract with its size and the columns missing from any of its files.

    ``files`` must be the output of `filter_feed_files`.
    """
    expected_cols = csv_files.column_names_for_feed(
        feeds, lambda layout: layout.columns
    )
    file_stats = csv_files.with_header(files, feeds).select(
        "feed",
        "extracted_at",
        F.length("content").alias("bytes"),
        csv_files.record_count(csv_files.content_lines()).alias("records"),
        F.array_except(expected_cols, "header").alias("absent"),
    )
    return file_stats.groupBy("feed", "extracted_at").agg(
        F.expr("count(*) as files"),
        F.expr("sum(bytes) as total_bytes"),
        F.expr("sum(records) as records"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(absent)))) as absent_columns"
        ),
    )


def validate_extracts(files: DataFrame, extracts: Sequence[Extract]) -> list[Extract]:
    """Parse and validate the extracts, setting ``problem`` on any that are rejected."""
    if not extracts:
        return []
    summary = summarise_extracts(
        filter_extract_files(files, extracts), list(_group_by_feed(extracts))
    )
    headers = summary.select("feed", "extracted_at", "absent_columns")
    missing_by_extract = {
        (feed, timestamp): tuple(cols) for feed, timestamp, cols in headers.collect()
    }
    schema_checked = []
    for extract in extracts:
        missing_cols = missing_by_extract[extract.feed, extract.extracted_at]
        missing_required = [
            name for name in LAYOUTS[extract.feed].required if name in missing_cols
        ]
        error = (
            f"required columns are missing: {', '.join(missing_required)}"
            if missing_required
            else None
        )
        schema_checked.append(
            replace(extract, absent_columns=missing_cols, problem=error)
        )
    groups = map_concurrently(
        files.sparkSession,
        lambda group: _parse_extracts(files, group),
        _group_by_feed(schema_checked).values(),
    )
    results = sorted(extract for group in groups for extract in group)
    for result in results:
        if not result.accepted:
            log.warning(
                "%s extract of %s rejected: %s",
                result.feed,
                result.extracted_at,
                result.problem,
            )
    return results


def get_deduplicated_records(extracts: Sequence[Extract]) -> DataFrame:
    """Return the records to load, deduplicated by ID within each extract.

    All extracts must be accepted, belong to one feed and come from one `validate_extracts` call.
    """
    timestamps = [timestamp_ntz_literal(extract.extracted_at) for extract in extracts]
    records = extracts[0].parsed.filter(F.col("extracted_at").isin(*timestamps))
    rule = MERGE_RULES.get(extracts[0].feed)
    if not rule or rule.strict_ids:
        return records
    # Partition a single extract by ID alone to avoid a second shuffle in the merge.
    keys = [rule.key] if len(extracts) == 1 else [rule.key, "extracted_at"]
    valid_df = records.filter(F.isnotnull(rule.key))
    return keep_latest(valid_df, keys, rule.event_time, csv_files.FILE_ORDER)


def _aggregate_file_listing(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    files_by_extract = csv_files.filter_feed_files(files, feeds).groupBy(
        "feed", "extracted_at"
    )
    return files_by_extract.agg(F.expr("count(*)"), F.min("path"), F.max("path"))


def _read_records(files: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    extract_files = filter_extract_files(files, extracts)
    if any("source_id" in extract.absent_columns for extract in extracts):
        return keyed_intake_records(extract_files)
    return clean_records(extract_files, extracts[0].feed)


def _parse_extracts(files: DataFrame, extracts: list[Extract]) -> list[Extract]:
    """Parse one feed's extracts and count their records.

    If the feed has ``strict_ids``, reject extracts that contain null or duplicate IDs.
    """
    feed = extracts[0].feed
    rule = MERGE_RULES.get(extracts[0].feed)
    columns = "extracted_at", *csv_files.FILE_ORDER, *LAYOUTS[feed].columns
    parsed_df = materialize(_read_records(files, extracts).select(*columns), "records")
    ids = parsed_df.selectExpr(
        "extracted_at", f"{rule.key if rule else 'null'} as id", "1 as records"
    )
    if is_strict := rule is not None and rule.strict_ids:
        ids = count_by_key(ids, ["extracted_at", "id"])
    counts = ids.groupBy("extracted_at").agg(
        F.expr("sum(records)"),
        F.expr("count(id) > 0"),
        F.expr("sum(if(id is null or records > 1, records, 0))"),
    )
    stats_by_extract = {timestamp: stats for timestamp, *stats in counts.collect()}

    def apply_stats(extract: Extract) -> Extract:
        record_count, has_ids, invalid_count = stats_by_extract.get(
            extract.extracted_at, (0, False, 0)
        )
        if extract.accepted and is_strict and invalid_count:
            extract = replace(
                extract,
                problem=f"{invalid_count} records have an unusable or repeated id",
            )
        return replace(extract, records=record_count, has_ids=has_ids, parsed=parsed_df)

    return [apply_stats(extract) for extract in extracts]


def _group_by_feed(extracts: Sequence[Extract]) -> dict[str, list[Extract]]:
    groups: dict[str, list[Extract]] = {}
    for extract in extracts:
        groups.setdefault(extract.feed, []).append(extract)
    return groups
