"""Tests for backfills, persistent catalog registration and per-feed directories."""

from collections import Counter

import pytest

from carelane import cli
from carelane.ingest.rules import KEYED_FEEDS
from carelane.jobs import queries
from carelane.jobs.backfill import snapshot_name
from carelane.jobs.registration import REGISTERED_NAMES
from carelane.plans import catalog
from tests.helpers import (
    by_plain_sql,
    day,
    make_feed_file,
    read_table,
    values,
    write_inputs,
)

ID_COLUMN = "activity_instance_id"


def test_backfill_skips_failed_day_and_resumes_after_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_referral_file(days):
        record = {"r_number": str(days), "rt_referral_date": day(days)}
        return make_feed_file("rt_referral", day(days, 5), [record])

    treatment = {ID_COLUMN: "1", "r_number": "-2", "first_treat_date": day(-2, 12)}
    files = [
        *(make_feed_file(feed, day(-2, 5), []) for feed in KEYED_FEEDS[1:]),
        *map(make_referral_file, (-2, -1, 0, 1)),
        make_feed_file("rt_ct", day(-1, 5), "CT Date\n"),
        make_feed_file("rt_ct", day(0, 6), []),
        make_feed_file(
            "rt_treat", day(-1, 5), [treatment | {"appointment_status": "Completed"}]
        ),
    ]
    folder = write_inputs(tmp_path, extract_files=files)

    def run_backfill():
        trend_df = queries.warehouse_backfill(
            spark, folder, warehouse.root, day(-2).date()
        )
        return sorted(
            trend_df.filter("measure != 'operational_risk_group'")
            .drop("measure")
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(catalog.FACTS, "fact_rt_pathway", lambda *_: 1 / 0)
        run_backfill()
    expected = [
        (day(-2).date(), "Awaiting Booking", 1),
        (day(-1).date(), "rt_ct", 0),
        (day(0).date(), "Awaiting Booking", 2),
        (day(0).date(), "Treated", 1),
    ]
    assert run_backfill() == expected
    snapshot = warehouse.snapshot()
    spark.catalog.dropTempView("fact_rt_pathway")
    assert run_backfill() == expected and warehouse.snapshot() == snapshot
    assert spark.table("fact_rt_pathway").count() == 3
    assert values(warehouse.read("rt_referral"), "r_number") == ["-1", "-2", "0"]
    (retained_folder,) = snapshot.folders(snapshot_name("fact_rt_pathway", day(-2)))
    assert f"{warehouse.root}/{retained_folder}" not in warehouse.unused_folders()


def test_new_session_reads_latest_catalog_registration(
    spark, warehouse, small_dir, tmp_path
):
    catalog_rows = queries.publish_catalog(
        spark, small_dir, namespace="waits"
    ).collect()
    assert {row.object_name for row in catalog_rows} == set(REGISTERED_NAMES)
    for name in REGISTERED_NAMES:
        rows = (by_plain_sql if name in catalog.MODELS else read_table)(small_dir, name)
        null_counts = Counter(
            column for row in rows for column in row if row[column] is None
        )
        column_stats = {
            (row.column_name, *row[3:])
            for row in catalog_rows
            if row.object_name == name
        }
        assert column_stats == {
            (column, len(rows), null_counts[column]) for column in rows[0]
        }

    spark.sql("create view waits.own as select 1 as kept")
    tasks = [{ID_COLUMN: str(days), "booking_due_date": day(days)} for days in (0, 50)]
    folder = write_inputs(
        tmp_path, extract_files=[make_feed_file("rt_booking", day(0), tasks)]
    )
    for cli_args in (["load", "rt_booking"], ["register", "waits"]):
        assert not cli.main(
            [*cli_args, "--input", folder, "--warehouse", warehouse.root]
        )
    new_session = spark.newSession()
    expected_counts = {"fact_full_pathway": 0, "rt_booking": 2, "own": 1}
    assert {
        name: new_session.sql(f"from waits.{name}").count() for name in expected_counts
    } == expected_counts
