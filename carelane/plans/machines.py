"""Treatment machine schedules: appointment slots, operating hours and daily capacity.

Operating hours start when the dummy patient's check ends and end when the first ``Closed``
activity starts. Durations are summed as integer microseconds so threshold comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.rules import classify, only_if, percentage
from carelane.functions.times import MICROS_PER_MINUTE, day_of, elapsed, elapsed_minutes
from carelane.standards import DUMMY_PATIENT_PREFIX

MACHINE_DAY = ["machine", "appt_date"]

_IS_OPENING_MARKER = f"startswith(r_number, '{DUMMY_PATIENT_PREFIX}') is true"
_IS_CLOSING_MARKER = "contains(lower(activity_name), 'closed') is true"
_IS_CANCELLED = "contains(lower(appointment_status), 'cancelled') is true"
_IS_PATIENT_SLOT = (
    f"r_number is not null and not ({_IS_CLOSING_MARKER}) and not ({_IS_CANCELLED})"
)
_IS_OPEN_DAY = "capacity_end > capacity_start + interval 1 hour"


def classify_slots(appointments: DataFrame) -> DataFrame:
    """Return every slot with its date, duration and appointment type."""
    type_rules = {
        "CLOSE": _IS_CLOSING_MARKER,
        "CANCELLED": _IS_CANCELLED,
        "CATCHUP": "r_number is null",
    }
    return appointments.select(
        "activity_instance_id",
        "machine",
        day_of("appt_start").alias("appt_date"),
        "appt_start",
        "appt_end",
        "r_number",
        "activity_name",
        elapsed_minutes("appt_start", "appt_end").alias("duration_minutes"),
        classify(type_rules, "PATIENT").alias("appt_type"),
    )


def filter_patient_slots(appointments: DataFrame) -> DataFrame:
    """Return non-cancelled patient slots that have a start time, including dummy patients."""
    return appointments.filter(f"appt_start is not null and {_IS_PATIENT_SLOT}")


def diary_entries(appointments: DataFrame) -> DataFrame:
    """Select the slot times and the opening, closing and patient flags used to compute capacity."""
    return appointments.filter(
        "machine is not null and appt_start is not null"
    ).selectExpr(
        "machine",
        "date(appt_start) as appt_date",
        "appt_start",
        "appt_end",
        f"{_IS_OPENING_MARKER} as opens",
        f"{_IS_CLOSING_MARKER} as closes",
        f"{_IS_PATIENT_SLOT} as for_patient",
    )


def operating_windows(entries: DataFrame) -> DataFrame:
    """Derive operating hours from `diary_entries` for each machine-day open for over an hour."""
    return (
        entries.filter("opens or closes")
        .groupBy(*MACHINE_DAY)
        .agg(*(agg_expr.alias(name) for name, agg_expr in _opening_hours().items()))
        .filter(_IS_OPEN_DAY)
        .withColumn(
            "capacity_minutes", elapsed_minutes("capacity_start", "capacity_end")
        )
    )


def open_day_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct time intervals of each open machine-day, with its operating hours.

    Entries with the same start and end are combined before the shuffle, so duplicates cannot skew
    a single task. The intervals retain the marker flags, so the input is scanned only once.
    """
    flag_aggs = (
        F.bool_or(name).alias(name) for name in ("opens", "closes", "for_patient")
    )
    intervals = entries.groupBy(*MACHINE_DAY, "appt_start", "appt_end").agg(*flag_aggs)
    day_window = Window.partitionBy(*MACHINE_DAY)
    operating_hours = {
        name: agg_expr.over(day_window) for name, agg_expr in _opening_hours().items()
    }
    return intervals.withColumns(operating_hours).filter(_IS_OPEN_DAY)


def daily_capacity(entries: DataFrame) -> DataFrame:
    """Compute capacity, lost time, demand and utilisation per machine-day from `diary_entries`.

    A slot that starts within operating hours contributes its full duration. Cancelled and catch-up
    slots count as lost time, unless a patient slot or closing marker has the same start and end.
    """
    duration_micros = only_if(
        "appt_start >= capacity_start and appt_start < capacity_end",
        elapsed("microsecond", "appt_start", "appt_end"),
    )
    daily_totals = (
        open_day_entries(entries)
        .groupBy(*MACHINE_DAY, "capacity_start", "capacity_end")
        .agg(
            elapsed("microsecond", "capacity_start", "capacity_end").alias("capacity"),
            F.sum(only_if("for_patient", duration_micros)).alias("demand"),
            F.zeroifnull(
                F.sum(only_if("not (for_patient or closes)", duration_micros))
            ).alias("lost"),
        )
        .withColumn("net_capacity", F.expr("capacity - lost"))
    )
    return daily_totals.select(
        *MACHINE_DAY,
        "capacity_start",
        "capacity_end",
        *(
            F.expr(f"{metric} / {MICROS_PER_MINUTE} as {metric}_minutes")
            for metric in ("capacity", "lost", "net_capacity", "demand")
        ),
        percentage("demand", f"greatest(net_capacity, {MICROS_PER_MINUTE})").alias(
            "utilisation_pct"
        ),
        F.expr(f"(demand - net_capacity) / {MICROS_PER_MINUTE} as variance_minutes"),
        pressure().alias("capacity_status"),
    )


def pressure() -> Column:
    """Classify capacity status from ``demand`` and ``net_capacity``, in integer microseconds."""
    status_rules = {
        "Over Capacity": "demand > net_capacity",
        "High Pressure": "demand > 0.9 * net_capacity",
        "Moderate": "demand > 0.75 * net_capacity",
    }
    return classify(status_rules, "OK")


def _opening_hours() -> dict[str, Column]:
    return {
        "capacity_start": F.min(only_if("opens", "appt_end")),
        "capacity_end": F.min(only_if("closes", "appt_start")),
    }
