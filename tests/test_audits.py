"""Tests for the file and load audit queries against a brute-force reference implementation."""

from collections import Counter
from datetime import date

import pytest

from carelane.ingest import queries
from carelane.ingest.rules import ACTIVITY_FEEDS, KEYED_FEEDS
from carelane.sources.layouts import ACTIVITY_ID, LAYOUTS
from carelane.sources.schemas import STAGING
from tests import brute_force
from tests.helpers import (
    TODAY,
    assert_same_rows,
    day,
    make_feed_file,
    read_table,
    write_inputs,
)


@pytest.fixture(scope="module")
def folder(medium_dir, tmp_path_factory):
    """Write the standard tables plus synthetic files that are empty or cause a load rejection."""
    tables = {
        name: read_table(medium_dir, name) for name in (*STAGING, "extract_files")
    }
    tables["extract_files"] += [
        make_feed_file("rt_booking", day(-9), ""),
        make_feed_file("oncology_intake", day(-9), "ID,Date Referred\nx,soon\n"),
        make_feed_file("oncology_intake", day(-9), "R Number\nR1\n", centre=1),
        make_feed_file("rt_ct", day(1), [{ACTIVITY_ID: "1"}] * 2),
    ]
    return write_inputs(tmp_path_factory.mktemp("audits"), **tables)


@pytest.fixture(scope="module")
def files(folder):
    return read_table(folder, "extract_files")


def iter_extracts(files, feeds=LAYOUTS):
    for feed in feeds:
        for extracted_at, extract in brute_force.extracts(files, feed).items():
            yield {"feed": feed, "extracted_at": extracted_at}, extract


def test_catalogue(spark, folder, files):
    expected = [
        dict(
            key,
            files=len(extract),
            total_bytes=sum(file.size for file in extract),
            records=sum(len(file.raw) for file in extract),
            is_complete=brute_force.has_required_columns(extract),
            is_newest=extract == brute_force.get_latest_extract(files, key["feed"]),
        )
        for key, extract in iter_extracts(files)
    ]
    assert_same_rows(queries.extract_catalogue(spark, folder), expected)


def test_header_drift(spark, folder, files):
    expected = []
    for key, extract in iter_extracts(files):
        layout = LAYOUTS[key["feed"]]
        drift_counts = Counter(
            name for file in extract for name in set(file.header) ^ set(layout.columns)
        )
        for name, count in drift_counts.items():
            finding = (
                "missing required" if name in layout.required else "missing optional"
            )
            finding = finding if name in layout.columns else "unknown"
            expected.append(dict(key, column_name=name, finding=finding, files=count))
    assert_same_rows(queries.extract_header_drift(spark, folder), expected)


def test_bad_values(spark, folder, files):
    def get_validation_error(feed, name, text):
        if name == ACTIVITY_ID:
            return not brute_force.clean_id(text) and "bad key"
        has_time_value = name in LAYOUTS[
            feed
        ].time_columns and not brute_force.is_missing(text)
        return (
            has_time_value
            and not brute_force.parse_value(feed, name, text)
            and "bad time"
        )

    columns = ("path", "record_no", "column_name", "feed", "reason", "raw_value")
    expected = [
        dict(zip(columns, (file.path, record_no, name, file.feed, reason, raw_value)))
        for _, extract in iter_extracts(files)
        for file in extract
        for record_no, record in enumerate(file.raw, start=1)
        for name, raw_value in record.items()
        if (reason := get_validation_error(file.feed, name, raw_value))
    ]
    assert_same_rows(queries.extract_bad_values(spark, folder), expected)


def test_top_keys(spark, folder, files):
    expected = []
    for key, extract in iter_extracts(files, ACTIVITY_FEEDS):
        ids = (
            brute_force.clean_id(row.get(ACTIVITY_ID))
            for file in extract
            for row in file.raw
        )
        ranked = Counter(sorted(filter(None, ids))).most_common(5)
        for position, (activity_id, count) in enumerate(ranked, start=1):
            expected.append(
                dict(
                    key,
                    position=position,
                    activity_instance_id=activity_id,
                    records=count,
                )
            )
    assert_same_rows(queries.extract_top_keys(spark, folder), expected)


def get_staging_before_and_after_load(folder, files, feed):
    """Return the staging rows before and after a load, indexed by key (position for referrals)."""
    before = read_table(folder, feed)
    after = (
        brute_force.load(before, brute_force.get_latest_extract(files, feed), TODAY)
        or before
    )
    if feed == "rt_referral":
        return dict(enumerate(before)), dict(enumerate(after))
    return (
        {row[LAYOUTS[feed].columns[0]]: row for row in rows} for rows in (before, after)
    )


def test_audit_counts(spark, folder, files):
    expected = []
    for feed in KEYED_FEEDS:
        before, after = get_staging_before_and_after_load(folder, files, feed)
        expected.append(
            dict(
                feed=feed,
                records_read=len(
                    brute_force.all_records(brute_force.get_latest_extract(files, feed))
                ),
                rows_before=len(before),
                inserted=len(after.keys() - before),
                changed=sum(after.get(key, row) != row for key, row in before.items()),
                deleted=len(before.keys() - after),
                rows_after=len(after),
            )
        )
    assert_same_rows(queries.load_audit_counts(spark, folder), expected)


def test_reconcile_preview_lists_rows_deleted_by_load(spark, folder, files):
    expected = []
    for feed in ("rt_ecad", "rt_treat"):
        before, after = get_staging_before_and_after_load(folder, files, feed)
        for row in map(before.get, before.keys() - after):
            fields = {
                name: row[name]
                for name in (ACTIVITY_ID, "r_number", "appointment_status")
            }
            expected.append(
                dict(fields, feed=feed, event_time=row[brute_force.EVENT_TIMES[feed]])
            )
    assert expected
    assert_same_rows(queries.reconcile_preview(spark, folder), expected)


def test_ignored_corrections_lists_values_not_applied_by_load(spark, folder, files):
    expected = []
    for feed in ACTIVITY_FEEDS:
        _, after = get_staging_before_and_after_load(folder, files, feed)
        for key, record in (
            brute_force.deduplicate_by_id(brute_force.get_latest_extract(files, feed))
            or {}
        ).items():
            expected += [
                dict(
                    feed=feed,
                    activity_instance_id=key,
                    column_name=name,
                    staged_value=after[key][name] and str(after[key][name]),
                    extract_value=str(value),
                )
                for name, value in record.items()
                if value not in (None, after[key][name])
            ]
    assert expected
    assert_same_rows(queries.load_ignored_corrections(spark, folder), expected)


def test_reschedules_lists_date_changes_between_consecutive_loads(spark, folder, files):
    table = read_table(folder, "rt_treat")
    expected = []
    for extracted_at, extract in brute_force.extracts(files, "rt_treat").items():
        after = (
            brute_force.load(table, extract, extracted_at.replace(hour=0, minute=0))
            or table
        )
        new_dates = {row[ACTIVITY_ID]: row["first_treat_date"] for row in after}
        for row in table:
            key = row[ACTIVITY_ID]
            old = row["first_treat_date"]
            if old and old != (new := new_dates.get(key)):
                change = "undated" if key in new_dates else "removed"
                change = (
                    change
                    if not new
                    else "postponed" if new > old else "brought forward"
                )
                days_moved = new and (new.date() - old.date()).days
                expected.append(
                    (key, extracted_at, row["r_number"], change, old, new, days_moved)
                )
        table = after
    result = queries.treatment_reschedules(spark, folder)
    assert {"removed", "postponed"} <= {row[3] for row in expected}
    assert_same_rows(result, [dict(zip(result.columns, row)) for row in expected])


def test_daily_intake_export_is_selected_by_file_name(spark, folder, files):
    matching_files = [
        file for file in files if "/oncology_intake_2025-06-26" in file["path"]
    ]
    expected = [
        dict(record, path=file.path, record_no=record_no)
        for file in brute_force.get_latest_extract(matching_files, "oncology_intake")
        for record_no, record in enumerate(file.records, start=1)
    ]
    assert_same_rows(queries.intake_export_for_day(spark, folder), expected)
    assert queries.intake_export_for_day(spark, folder, date(2020, 1, 1)).isEmpty()


def test_source_keys(spark, folder, files):
    expected = []
    for key, extract in iter_extracts(files, ["oncology_intake"]):
        positions = [(file, i + 1) for file in extract for i in range(len(file.raw))]
        for (file, record_no), record in zip(
            positions, brute_force.all_records(extract)
        ):
            expected.append(
                dict(
                    {
                        name: record[name]
                        for name in ("source_id", "r_number", "date_referred")
                    },
                    path=file.path,
                    record_no=record_no,
                    extracted_at=key["extracted_at"],
                    key_origin="id" if "source_id" in file.header else "position",
                )
            )
    assert_same_rows(queries.intake_source_keys(spark, folder), expected)
