"""Rules for merging each feed's records into its staging table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.sources.layouts import ACTIVITY_ID, LAYOUTS
from carelane.sources.schemas import STAGING


@dataclass(frozen=True)
class MergeRule:
    """Upsert configuration for a feed whose records have an id.

    Records with invalid ids are dropped, and deduplication keeps the latest by ``event_time``.
    With ``strict_ids``, a single invalid or duplicate id rejects the whole extract instead.

    ``days_back`` and ``days_ahead`` define the window around today that the source exports in full.
    A staged row in that window but missing from the extract must have been deleted at the source.
    """

    overwrite: tuple[str, ...]
    event_time: str
    key: str = ACTIVITY_ID
    strict_ids: bool = False
    days_back: int | None = None
    days_ahead: int | None = None

    @property
    def deletes(self) -> bool:
        """Whether a load can delete staged rows."""
        return self.days_back is not None

    def expected(self, clock: RunClock) -> Column:
        """Return a predicate for staged rows in the window that the source exports in full."""
        in_window = F.col(self.event_time) >= clock.midnight(-self.days_back)
        if self.days_ahead is not None:
            in_window &= F.col(self.event_time) <= clock.midnight(self.days_ahead)
        return in_window


MERGE_RULES = {
    "rt_booking": MergeRule(
        overwrite=("booking_due_date", "booking_status", "oncologist"),
        event_time="booking_due_date",
    ),
    "rt_ecad": MergeRule(
        overwrite=("ecad", "oncologist", "appointment_status"),
        event_time="ecad",
        days_back=90,
    ),
    "rt_ct": MergeRule(
        overwrite=("ct_date", "appointment_status", "resource_name", "oncologist"),
        event_time="ct_date",
        strict_ids=True,
    ),
    "rt_treat": MergeRule(
        overwrite=(
            "first_treat_date",
            "appointment_status",
            "resource_name",
            "oncologist",
            "activity_note",
        ),
        event_time="first_treat_date",
        days_back=1,
        days_ahead=90,
    ),
    "machine_appointments": MergeRule(
        overwrite=(
            "appt_start",
            "appt_end",
            "activity_name",
            "machine",
            "appointment_status",
        ),
        event_time="appt_start",
    ),
    "oncology_intake": MergeRule(
        overwrite=tuple(
            column
            for column in STAGING["oncology_intake"].names
            if column != "source_id"
        ),
        event_time="date_referred",
        key="source_id",
        strict_ids=True,
    ),
}

# Referrals have no id. They are inserted if this composite key is new, and are never updated.
REFERRAL_KEY = ("nhs_number", "rt_referral_date")

# All feeds except the clinic feed, which is append-only.
KEYED_FEEDS = ("rt_referral", *MERGE_RULES)
DELETING_FEEDS = tuple(feed for feed, rule in MERGE_RULES.items() if rule.deletes)
ACTIVITY_FEEDS = tuple(
    feed for feed, rule in MERGE_RULES.items() if rule.key == ACTIVITY_ID
)
ALL_FEEDS = tuple(LAYOUTS)
