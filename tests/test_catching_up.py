"""Incremental backfills recompute only changed partitions and match a full rebuild."""

import threading

import pytest

from carelane.clock import DEFAULT_CLOCK
from carelane.ingest.rules import KEYED_FEEDS
from carelane.jobs import backfill
from carelane.jobs.refresh import rebuild
from carelane.plans import machines
from carelane.sources.partitions import (
    in_month_partitions,
    month_partition,
    collect_month_partitions,
)
from carelane.sources.tables import Tables
from tests.helpers import day, make_feed_file, make_dataframe, values, write_inputs

CAPACITY_TABLE = "fact_rt_machine_capacity"


def open_day(days):
    """Return a machine-day's slots: an opening check, a one-hour appointment and a closing marker."""
    fields_by_hour = {
        7: {"r_number": "ZZZZ1"},
        9: {"r_number": "R1"},
        18: {"activity_name": "Closed"},
    }
    return [
        {"activity_instance_id": f"{days}/{hour}", "machine": "M", **fields}
        | {"appt_start": day(days, hour), "appt_end": day(days, hour + 1)}
        for hour, fields in fields_by_hour.items()
    ]


def test_capacity_is_recomputed_only_for_changed_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    unchanged_day, emptied_day, moved_from_day, current_day = map(
        open_day, (-300, -200, -100, 0)
    )
    updates = [slot | {"appt_start": None} for slot in emptied_day]
    updates.append(
        moved_from_day[1] | {"appt_start": day(0, 11), "appt_end": day(0, 13)}
    )
    files = [make_feed_file(feed, day(-1, 5), []) for feed in KEYED_FEEDS]
    files.append(make_feed_file("machine_appointments", day(0, 5), updates))
    appointments = unchanged_day + emptied_day + moved_from_day + current_day
    inputs = Tables(
        spark,
        write_inputs(tmp_path, machine_appointments=appointments, extract_files=files),
    )
    input_row_counts = []
    daily_capacity = machines.daily_capacity

    def spy_daily_capacity(slots_df):
        input_row_counts.append(slots_df.count())
        return daily_capacity(slots_df)

    def get_demand_by_date(table):
        return dict(values(warehouse.read(table), "appt_date", "demand_minutes"))

    monkeypatch.setattr(machines, "daily_capacity", spy_daily_capacity)
    backfill.backfill(inputs, warehouse, day(-1).date(), day(0).date())
    first_snapshot, second_snapshot = (
        backfill.snapshot_name(CAPACITY_TABLE, day(days)) for days in (-1, 0)
    )
    assert get_demand_by_date(first_snapshot) == {
        day(days).date(): 60 for days in (-300, -200, -100, 0)
    }
    assert get_demand_by_date(second_snapshot) == {
        day(-300).date(): 60,
        day(-100).date(): None,
        day(0).date(): 180,
    }
    rebuilt_df = rebuild(inputs, warehouse, DEFAULT_CLOCK)[CAPACITY_TABLE]
    assert sorted(warehouse.read(second_snapshot).collect()) == sorted(
        rebuilt_df.collect()
    )
    assert input_row_counts == [12, 6, 9]


def test_backfill_prefetches_next_day_extracts(spark, warehouse, tmp_path, monkeypatch):
    files = [make_feed_file("rt_ct", day(days, 5), []) for days in (-1, 0, 1)]
    inputs = Tables(spark, write_inputs(tmp_path, extract_files=files))
    prefetch_started = threading.Event()
    extract_times = []
    newest_extracts = backfill.newest_extracts

    def spy_newest_extracts(*args):
        prefetch_started.set()
        return newest_extracts(*args)

    def fail_refresh(*_, extracts, **__):
        assert prefetch_started.wait(30)
        extract_times.append(extracts and extracts["rt_ct"].extracted_at)
        raise backfill.FeedFailed("rt_referral", "no extract")

    monkeypatch.setattr(backfill, "newest_extracts", spy_newest_extracts)
    monkeypatch.setattr(backfill, "refresh", fail_refresh)
    backfill.backfill(inputs, warehouse, day(-1).date(), day(0).date())
    assert extract_times == [None, day(0, 5)]


def test_overwriting_derived_table_invalidates_staleness_tracking(spark, warehouse):
    df = make_dataframe(spark, "at:time", [(day(0),), (None,)])
    with warehouse.change() as txn:
        txn.replace("source", df, month_partition("at"))
        txn.replace("derived", df)
        txn.note_source("derived", "source")
    assert warehouse.snapshot().stale_partitions("derived", "source") == set()
    with warehouse.change() as txn:
        txn.append("source", df.filter("at is null"), month_partition("at"))
    assert warehouse.snapshot().stale_partitions("derived", "source") == {"undated"}
    warehouse.replace("derived", df)
    assert warehouse.snapshot().stale_partitions("derived", "source") is None


@pytest.mark.parametrize("chosen", [set(), {"undated"}, {"2025-06-01"}])
def test_partition_filter_and_its_negation_cover_all_rows(spark, chosen):
    df = make_dataframe(spark, "at:time", [(day(0),), (day(30),), (None,)])
    other_partitions = {"2025-06-01", "2025-07-01", "undated"} - chosen
    assert (
        collect_month_partitions(df.filter(in_month_partitions("at", chosen)), "at")
        == chosen
    )
    assert (
        collect_month_partitions(df.filter(~in_month_partitions("at", chosen)), "at")
        == other_partitions
    )
