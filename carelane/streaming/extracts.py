"""Streaming ingestion of the keyed CSV feeds, applying complete extracts exactly once, in order.

Files arrive individually and out of order. Applying a partial extract is unsafe: rows from the
missing centres would look deleted, and a later file may cause the extract to be rejected. Files
are therefore landed in an inbox table, and an extract is applied only once it is *sealed* (marked
complete) in one of two ways:

* a ``*.manifest`` file, delivered like the data files, lists all of them, one per line; or
* the caller closes the delivery, which marks every landed extract as complete.

An unsealed extract blocks later extracts of the same feed, and all of these are listed in
`HELD_EXTRACTS`. If a sealed extract is older than one already applied, or has gained a file, the
feed rolls back to the last stored state before it and replays the extracts from there. The final
tables therefore depend only on which files arrived, not on their order.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelane.clock import RunClock
from carelane.ingest.extracts import Extract, validate_extracts, list_extracts
from carelane.ingest.history import build_staging_history
from carelane.ingest.loads import load_extract
from carelane.ingest.rules import KEYED_FEEDS, MERGE_RULES
from carelane.operators.reshape import create_local_dataframe
from carelane.session import map_concurrently
from carelane.sources.csv_files import filter_feed_files, is_feed_file
from carelane.sources.partitions import repartition_by_month, month_partition
from carelane.sources.schemas import INPUTS, parse_schema
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Change, Warehouse
from carelane.streaming.runner import follow

log = logging.getLogger(__name__)

INBOX = "extract_inbox"
EXTRACT_LOG = "extract_log"
HELD_EXTRACTS = "held_extracts"

# Batch size for applying a backlog of extracts. Each batch takes one pass over the staging table.
_EXTRACTS_PER_JOB = 16

_HELD_SCHEMA = parse_schema("feed extracted_at:time files:long reason")
LOG_SCHEMA = parse_schema(
    """feed extracted_at:time files:long records:long accepted:boolean problem staged_rows:long
    base_commit:long"""
)


class _ExtractLogEntry(NamedTuple):
    """A row of `EXTRACT_LOG`. ``base_commit`` identifies the snapshot its pass started from."""

    feed: str
    extracted_at: datetime
    files: int
    records: int
    accepted: bool
    problem: str | None
    staged_rows: int
    base_commit: int

    @classmethod
    def of(
        cls, extract: Extract, staged_rows: int, base_commit: int
    ) -> _ExtractLogEntry:
        extract_fields = (
            extract.feed,
            extract.extracted_at,
            extract.files,
            extract.records,
        )
        return cls(
            *extract_fields, extract.accepted, extract.problem, staged_rows, base_commit
        )


class _FeedPass(NamedTuple):
    """A feed's load plan: base commit, retained log entries, and pending and held extracts."""

    feed: str
    base_commit: int
    settled: list[_ExtractLogEntry]
    pending: list[Extract]
    held: list[tuple]


@dataclass(frozen=True)
class ExtractIngest:
    """The extract ingestion job for a warehouse. Run only one per warehouse.

    It must be the only writer to its feeds' staging tables and use the same feeds across restarts.
    """

    inputs: Tables
    warehouse: Warehouse
    feeds: Sequence[str] = KEYED_FEEDS

    def follow(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Land new feed files and manifests, ignoring other files, and apply sealed extracts."""

        def process_batch(batch_df: DataFrame, change: Change) -> None:
            change.append(INBOX, batch_df, partition=F.col("feed"))
            self._apply_sealed(change, closed=False)

        feed_files_df = files_df.filter(is_feed_file(self.feeds) | self._is_manifest())
        return follow("extracts", feed_files_df, self.warehouse, process_batch, every)

    def close_delivery(self) -> None:
        """Mark every landed extract as complete and apply any that were held."""
        with self.warehouse.change() as change:
            self._apply_sealed(change, closed=True)

    def _apply_sealed(self, change: Change, closed: bool) -> None:
        spark = self.warehouse.spark
        tables = self.inputs.over(change.view)
        inbox_df = tables.stored_or(
            INBOX, lambda: create_local_dataframe(spark, [], INPUTS["extract_files"])
        )
        log_rows = (
            tables[EXTRACT_LOG].collect() if tables.is_stored(EXTRACT_LOG) else []
        )
        applied = sorted(_ExtractLogEntry(*row) for row in log_rows)
        landed_extracts = list_extracts(inbox_df, self.feeds)
        sealed_keys = (
            set(map(_arrival_key, landed_extracts))
            if closed
            else self._sealed_by_manifests(inbox_df)
        )
        plans = [
            self._work(feed, landed_extracts, applied, sealed_keys, change)
            for feed in self.feeds
        ]

        held_rows = [row for plan in plans for row in plan.held]
        change.replace(
            HELD_EXTRACTS,
            create_local_dataframe(spark, held_rows, _HELD_SCHEMA).coalesce(1),
        )
        if held_rows:
            log.info(
                "%d extracts are held back; see the table %s",
                len(held_rows),
                HELD_EXTRACTS,
            )
        missing_tables = {
            feed for feed in self.feeds if closed and feed not in change.base
        }
        active_plans = [
            plan for plan in plans if plan.pending or plan.feed in missing_tables
        ]
        if not active_plans:
            return
        log_entries = [entry for plan in plans for entry in plan.settled]
        for new_entries in map_concurrently(
            spark, lambda plan: self._run(plan, inbox_df, change), active_plans
        ):
            log_entries += new_entries
        change.replace(
            EXTRACT_LOG,
            create_local_dataframe(spark, log_entries, LOG_SCHEMA).coalesce(1),
        )

    def _is_manifest(self) -> Column:
        return F.col("feed").isin(*self.feeds) & F.col("path").endswith(".manifest")

    def _sealed_by_manifests(self, inbox_df: DataFrame) -> set[tuple]:
        """Return the `_arrival_key` of each extract whose files exactly match its manifests."""
        key_cols = ["feed", "extracted_at"]
        lines_expr = (
            r"explode(regexp_extract_all(string(content), r'[^\r\n]+', 0)) as name"
        )
        expected_files_df = inbox_df.filter(self._is_manifest()).selectExpr(
            *key_cols, lines_expr, "false as landed"
        )
        file_name_expr = "substring_index(path, '/', -1)"
        complete_df = (
            expected_files_df.union(
                filter_feed_files(inbox_df, self.feeds).selectExpr(
                    *key_cols, file_name_expr, "true"
                )
            )
            .groupBy(*key_cols, "name")
            .agg(
                F.expr("count_if(landed) as files"),
                F.expr("min(landed) < max(landed) as agreed"),
            )
            .groupBy(*key_cols)
            .agg(F.expr("sum(files) as files"), F.expr("every(agreed) as agreed"))
            .filter("agreed")
        )
        return set(map(_arrival_key, complete_df.collect()))

    def _work(
        self,
        feed: str,
        landed_extracts: list[Extract],
        log_entries: list[_ExtractLogEntry],
        sealed_keys: Collection[tuple],
        change: Change,
    ) -> _FeedPass:
        """Plan a feed's load from the point where its log diverges from its sealed extracts."""
        applied = [entry for entry in log_entries if entry.feed == feed]
        extracts = [extract for extract in landed_extracts if extract.feed == feed]
        processed_keys = set(map(_arrival_key, applied))
        complete_keys = processed_keys.union(sealed_keys)
        ready = list(
            takewhile(lambda extract: _arrival_key(extract) in complete_keys, extracts)
        )
        if applied and (not ready or ready[-1].extracted_at < applied[-1].extracted_at):
            # Rolling back now would undo extracts that cannot be replayed yet.
            base_commit, retained, pending = change.base.number, applied, []
        else:
            stale_entries = (
                entry
                for entry, extract in zip(applied, ready)
                if _arrival_key(entry) != _arrival_key(extract)
            )
            base_commit = next(
                (entry.base_commit for entry in stale_entries), change.base.number
            )
            retained = [entry for entry in applied if entry.base_commit < base_commit]
            pending = ready[len(retained) :]
        processed_keys.update(map(_arrival_key, pending))
        held_rows = [
            (*key, "waits for another extract" if key in sealed_keys else "not sealed")
            for key in map(_arrival_key, extracts)
            if key not in processed_keys
        ]
        return _FeedPass(feed, base_commit, retained, pending, held_rows)

    def _run(
        self, plan: _FeedPass, inbox_df: DataFrame, change: Change
    ) -> list[_ExtractLogEntry]:
        """Load a feed's single next extract incrementally, otherwise fall back to a replay."""
        if (
            len(plan.pending) != 1
            or not plan.settled
            or plan.base_commit != change.base.number
        ):
            return self._replay(plan, inbox_df, change)
        (extract,) = validate_extracts(inbox_df, plan.pending)
        staging_df = change.base.read(plan.feed)
        clock = RunClock.at(extract.extracted_at)
        report = load_extract(change, staging_df, extract, clock)
        staged_rows = plan.settled[-1].staged_rows + report.inserted - report.deleted
        return [_ExtractLogEntry.of(extract, staged_rows, plan.base_commit)]

    def _replay(
        self, plan: _FeedPass, inbox_df: DataFrame, change: Change
    ) -> list[_ExtractLogEntry]:
        """Rewrite the full staging table, recording its row count after each extract."""
        staging_df = self.inputs.over(self.warehouse.snapshot(plan.base_commit))[
            plan.feed
        ]
        if not plan.pending:
            change.replace(plan.feed, staging_df)
        log_entries = []
        for offset in range(0, len(plan.pending), _EXTRACTS_PER_JOB):
            extracts = validate_extracts(
                inbox_df, plan.pending[offset : offset + _EXTRACTS_PER_JOB]
            )
            row_counts = Observation()
            count_exprs = [
                F.expr(
                    f"count_if(step <= {step} and (ended_at > {step}) is not false) as `{step}`"
                )
                for step in range(1, len(extracts) + 1)
            ]
            history_df = build_staging_history(staging_df, extracts).observe(
                row_counts, *count_exprs
            )
            current_df = history_df.filter("ended_at is null").select(
                *staging_df.columns
            )
            partition_col = None
            if rule := MERGE_RULES.get(plan.feed):
                current_df = repartition_by_month(current_df, rule.event_time)
                partition_col = month_partition(rule.event_time)
            staging_df = change.replace(plan.feed, current_df, partition_col)
            for extract, staged_rows in zip(extracts, row_counts.get.values()):
                log_entries.append(
                    _ExtractLogEntry.of(extract, staged_rows, plan.base_commit)
                )
        return log_entries


def _arrival_key(
    extract: Extract | _ExtractLogEntry | Row,
) -> tuple[str, datetime, int]:
    """Return a key of the extract's feed, extract time and landed file count."""
    return extract.feed, extract.extracted_at, extract.files
