"""The daily refresh: load the eight feeds, then rebuild and publish the warehouse.

A run first records its clock, and each stage commits its table with a marker identifying the run.
Rerunning with the same clock skips only the completed stages, regardless of where the run stopped.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame

from carelane.clock import RunClock
from carelane.ingest import loads
from carelane.ingest.extracts import Extract, newest_extracts
from carelane.ingest.rules import KEYED_FEEDS
from carelane.operators.reshape import create_local_dataframe
from carelane.plans import catalog, lookups, machines
from carelane.session import map_concurrently, run_concurrently
from carelane.sources.partitions import in_month_partitions
from carelane.sources.schemas import parse_schema
from carelane.sources.tables import INPUT_DIR_KEY, Tables
from carelane.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

_APPOINTMENTS_FEED = "machine_appointments"
_CAPACITY_FACT = "fact_rt_machine_capacity"

# Stages in the same group do not read each other's tables, so they run concurrently.
LOAD_STAGES = (*KEYED_FEEDS, loads.CLINIC)
STAGING_DERIVED_STAGES = ("lookups", "fact_oncology_pathway", _CAPACITY_FACT)
FACT_DERIVED_STAGES = ("fact_rt_pathway",)
STAGES = (*LOAD_STAGES, *STAGING_DERIVED_STAGES, *FACT_DERIVED_STAGES)

RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = parse_schema("run_time:time stage outcome detail")

# Key prefix for the markers that store the clock of the most recently started refresh.
_REFRESH_PREFIX = "refresh:"


class FeedFailed(loads.LoadError):
    """A ``feed`` has no extract or a rejected one, so the refresh cannot go on."""

    def __init__(self, feed: str, problem: str):
        super().__init__(problem)
        self.feed = feed


class RefreshStopped(RuntimeError):
    """Raised when a refresh stops early on request, leaving any later stages pending."""


def refresh(
    inputs: Tables,
    warehouse: Warehouse,
    clock: RunClock,
    stop_after: str | None = None,
    load_until_failure: bool = False,
    extracts: Mapping[str, Extract] | None = None,
) -> dict[str, DataFrame]:
    """Run or resume the refresh for the clock's date, and return the published models by name.

    All extracts are validated before loading. If one is missing or rejected, `FeedFailed` is
    raised and no table changes, except that ``load_until_failure`` loads the preceding feeds.
    ``stop_after`` names one of `STAGES`, after which the run raises `RefreshStopped`.
    ``extracts`` optionally supplies the prefetched `newest_extracts` of the inputs.
    """
    stages = STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
    with warehouse.change() as change:
        change.marks |= _clock_to_markers(clock, _REFRESH_PREFIX)
    run = _RunAttempt(
        inputs, warehouse, clock, f"refresh of {clock.today} at {clock.run_time}"
    )
    run.extracts = extracts
    run.complete(stages, load_until_failure)
    if stop_after:
        raise RefreshStopped(f"stopped after {stop_after}")
    return catalog.publish_models(inputs.over(warehouse.snapshot()), clock)


def rebuild(
    inputs: Tables, warehouse: Warehouse, clock: RunClock
) -> dict[str, DataFrame]:
    """Rebuild and publish every model from the current staging tables, without loading files."""
    run = _RunAttempt(
        inputs, warehouse, clock, f"rebuild {uuid.uuid4().hex}", from_scratch=True
    )
    run.complete([*STAGING_DERIVED_STAGES, *FACT_DERIVED_STAGES])
    return catalog.publish_models(inputs.over(warehouse.snapshot()), clock)


def last_clock(warehouse: Warehouse) -> RunClock | None:
    """Return the clock of the run that most recently completed a stage in the warehouse."""
    return _clock_from_markers(warehouse)


def last_refresh_clock(warehouse: Warehouse) -> RunClock | None:
    """Return the clock of the most recently started refresh, whether or not it completed."""
    return _clock_from_markers(warehouse, _REFRESH_PREFIX)


def _clock_to_markers(clock: RunClock, prefix: str = "") -> dict[str, str]:
    return {
        f"{prefix}today": str(clock.today),
        f"{prefix}run_time": clock.run_time.isoformat(),
    }


def _clock_from_markers(warehouse: Warehouse, prefix: str = "") -> RunClock | None:
    markers = warehouse.snapshot().marks
    today, run_time = (markers.get(prefix + key) for key in ("today", "run_time"))
    return (
        RunClock(date.fromisoformat(today), datetime.fromisoformat(run_time))
        if today
        else None
    )


class _RunAttempt:
    """A single execution attempt of a named run."""

    def __init__(
        self,
        inputs: Tables,
        warehouse: Warehouse,
        clock: RunClock,
        name: str,
        from_scratch: bool = False,
    ):
        self.inputs = inputs
        self.warehouse = warehouse
        self.clock = clock
        self.name = name
        self.from_scratch = from_scratch
        self.extracts: Mapping[str, Extract] | None = None
        self.outcomes: list[tuple] = []

    def complete(self, stages: Sequence[str], load_until_failure: bool = False) -> None:
        """Execute this run's pending stages, and log the outcomes even on failure."""
        markers = self.warehouse.snapshot().marks
        pending = [
            stage for stage in stages if markers.get(f"stage:{stage}") != self.name
        ]
        for stage in stages:
            if stage not in pending:
                self._record(stage, "skipped", "completed by an earlier attempt")
        try:
            if failure := self._first_failure(
                [feed for feed in KEYED_FEEDS if feed in pending]
            ):
                self._record(failure.feed, "failed", str(failure))
                preceding_stages = (
                    pending[: pending.index(failure.feed)] if load_until_failure else []
                )
                map_concurrently(self.inputs.spark, self._commit, preceding_stages)
                raise failure
            self._commit_groups(pending, LOAD_STAGES)
            # No model depends on the capacity fact, so the pathway stages need not wait for it.
            other_stages = [stage for stage in pending if stage != _CAPACITY_FACT]
            run_concurrently(
                self.inputs.spark,
                lambda: self._commit_groups(
                    other_stages, STAGING_DERIVED_STAGES, FACT_DERIVED_STAGES
                ),
                lambda: self._commit_groups(pending, [_CAPACITY_FACT]),
            )
        finally:
            outcomes_df = create_local_dataframe(
                self.inputs.spark, self.outcomes, _RUN_LOG_SCHEMA
            )
            with self.warehouse.change() as change:
                change.append(RUN_LOG, outcomes_df.coalesce(1))

    def _commit_groups(self, pending: Sequence[str], *groups: Sequence[str]) -> None:
        for group in groups:
            map_concurrently(
                self.inputs.spark, self._commit, filter(pending.__contains__, group)
            )

    def _first_failure(self, feeds: Sequence[str]) -> FeedFailed | None:
        if feeds and self.extracts is None:
            self.extracts = newest_extracts(self.inputs["extract_files"], feeds)
        for feed in feeds:
            if feed not in self.extracts:
                return FeedFailed(feed, f"feed {feed} has no extract")
            if reason := self.extracts[feed].problem:
                return FeedFailed(
                    feed, f"the newest extract of {feed} is rejected: {reason}"
                )
        return None

    def _commit(self, stage: str) -> None:
        with self._recording_failure(stage), self.warehouse.change() as change:
            detail = self._perform(stage, change)
            change.marks |= {
                f"stage:{stage}": self.name,
                INPUT_DIR_KEY: self.inputs.input_dir,
            }
            change.marks |= _clock_to_markers(self.clock)
        self._record(stage, "completed", detail)

    def _perform(self, stage: str, change: Change) -> str:
        tables = self.inputs.over(change.base)
        if stage in KEYED_FEEDS:
            return str(
                loads.load_extract(
                    change, tables[stage], self.extracts[stage], self.clock
                )
            )
        if stage == loads.CLINIC:
            return str(loads.load_newest_workbooks(change, tables, self.clock))
        if stage == "lookups":
            lookups.seed_rcr_lookups(change)
            return "seeded"
        if stage == _CAPACITY_FACT:
            change.replace(stage, self._capacity(tables))
            change.note_source(stage, _APPOINTMENTS_FEED)
        else:
            change.replace(stage, catalog.FACTS[stage](tables, self.clock))
        return "replaced"

    def _capacity(self, tables: Tables) -> DataFrame:
        """Return the full capacity fact table, recomputing the months whose appointments changed.

        Each machine-day depends only on its own slots, so rows for other months remain valid.
        """
        stale_months = tables.stored.stale_partitions(
            _CAPACITY_FACT, _APPOINTMENTS_FEED
        )
        if self.from_scratch or stale_months is None:
            return catalog.FACTS[_CAPACITY_FACT](tables, self.clock)
        recomputed_df = machines.daily_capacity(
            machines.diary_entries(tables.stored.read(_APPOINTMENTS_FEED, stale_months))
        )
        return recomputed_df.unionByName(
            tables[_CAPACITY_FACT].filter(
                ~in_month_partitions("appt_date", stale_months)
            )
        )

    @contextmanager
    def _recording_failure(self, stage: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._record(stage, "failed", str(error))
            raise

    def _record(self, stage: str, outcome: str, detail: str) -> None:
        level = logging.ERROR if outcome == "failed" else logging.INFO
        log.log(level, "%s: %s %s (%s)", self.name, stage, outcome, detail)
        self.outcomes.append((self.clock.run_time, stage, outcome, detail))
