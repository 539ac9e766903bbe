"""Reporting date and audit timestamp for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from carelane.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class RunClock:
    """A fixed reporting date and audit timestamp that make a run reproducible."""

    today: date
    run_time: datetime

    @classmethod
    def at(cls, run_time: datetime) -> RunClock:
        """Create a clock whose reporting date is the date of ``run_time``."""
        return cls(run_time.date(), run_time)

    def midnight(self, days: int = 0) -> Column:
        """Return the start of the reporting date, offset by ``days``."""
        return timestamp_ntz_literal(
            datetime.combine(self.today + timedelta(days), time.min)
        )

    def stamp(self) -> Column:
        """Return the run time as a literal for ``load_timestamp`` columns."""
        return timestamp_ntz_literal(self.run_time)


# Default reporting date for the predefined queries.
DEFAULT_CLOCK = RunClock.at(datetime(2025, 6, 27, 6))
