"""Tests that streams produce the same tables regardless of arrival order, batching and restarts."""

import random
from datetime import datetime, time

import pytest
from pyspark.errors import StreamingQueryException

from carelane import cli
from carelane.ingest.rules import KEYED_FEEDS
from carelane.queries import QUERIES
from carelane.sources.schemas import INPUTS
from carelane.sources.tables import Tables
from carelane.sources.warehouse import UNPARTITIONED
from carelane.streaming import machines, queries, treatment_watch
from carelane.streaming.clinics import ATTENDANCE, follow_attendance
from carelane.streaming.extracts import EXTRACT_LOG, HELD_EXTRACTS, ExtractIngest
from carelane.streaming.runner import follow
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    by_plain_sql,
    make_csv_file,
    day,
    make_feed_file,
    read_table,
    values,
    write_inputs,
    write_part,
)

ID_COLUMN = "activity_instance_id"


def replay_extracts(folder, feed):
    """Apply a feed's extracts sequentially and return the resulting staging table and log."""
    table, log = read_table(folder, feed), []
    for extracted_at, extract in brute_force.extracts(
        read_table(folder, "extract_files"), feed
    ).items():
        loaded = brute_force.load(
            table, extract, datetime.combine(extracted_at, time.min)
        )
        table = table if loaded is None else loaded
        counts = dict(
            records=len(brute_force.all_records(extract)), staged_rows=len(table)
        )
        log.append(
            dict(
                counts,
                feed=feed,
                extracted_at=extracted_at,
                accepted=loaded is not None,
            )
        )
    return table, log


def split_into_batches(rows):
    """Split rows into three random batches. The last is tiny so that it touches few partitions."""
    shuffled = random.Random(2).sample(rows, len(rows))
    return shuffled[: len(rows) // 2], shuffled[len(rows) // 2 : -2], shuffled[-2:]


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_clinic_attendance", ["oncology_clinic"]),
        ("stream_machine_capacity", ["machine_appointments"]),
        ("stream_treatment_courses", ["machine_appointments"]),
        ("stream_referral_to_treatment", ["rt_referral", "rt_treat"]),
    ],
)
def test_out_of_order_rows_across_restarts(
    spark, small_dir, warehouse, tmp_path, name, tables
):
    for batches in zip(
        *(split_into_batches(read_table(small_dir, table)) for table in tables)
    ):
        for table, batch in zip(tables, batches):
            write_part(tmp_path, table, batch)
        result = getattr(queries, name)(spark, str(tmp_path), warehouse.root)
    assert_same_rows(result, by_plain_sql(small_dir, name))


def test_late_closing_marker_removes_machine_day(spark, warehouse, tmp_path):
    def ingest_slots(*slots):
        rows = [dict(slot, machine="A", appt_end=slot["appt_start"]) for slot in slots]
        write_part(tmp_path, "machine_appointments", rows)
        capacity = queries.stream_machine_capacity(spark, str(tmp_path), warehouse.root)
        return values(capacity, "capacity_minutes")

    assert ingest_slots({"r_number": "ZZZZ1", "appt_start": day(0, 8)}) == []
    assert ingest_slots({"activity_name": "Closed", "appt_start": day(0, 18)}) == [600]
    assert ingest_slots({"activity_name": "Closed", "appt_start": day(0, 9)}) == []


def test_running_stream_keeps_outcome_with_latest_load_timestamp(
    spark, warehouse, tmp_path
):
    clinic_stream = Tables(spark, write_inputs(tmp_path)).stream("oncology_clinic")
    query = follow_attendance(clinic_stream, warehouse, every="100 milliseconds")
    try:
        for attended, loaded_at in [("Y", day(0)), ("N", day(-1))]:
            outcome = {"appointment_attended": attended, "load_timestamp": loaded_at}
            write_part(
                tmp_path,
                "oncology_clinic",
                [outcome | {"record_source": "Appointment"}],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(ATTENDANCE), "appointment_attended", "versions") == [
        ("Y", 2)
    ]


def test_late_slot_merges_two_courses(spark, warehouse, tmp_path):
    def ingest_slots(*start_times):
        slots = [{"r_number": "R1", "appt_start": start} for start in start_times]
        write_part(tmp_path, "machine_appointments", slots)
        courses = queries.stream_treatment_courses(spark, str(tmp_path), warehouse.root)
        return values(courses, "course_start", "slots", "treatment_days")

    assert ingest_slots(day(0), day(0), day(28)) == [(day(0), 2, 1), (day(28), 1, 1)]
    assert ingest_slots(day(14), day(28, 1)) == [(day(0), 5, 3)]


def test_late_treatment_matches_referral_two_calendar_months_earlier(
    spark, warehouse, tmp_path
):
    def ingest_treatment(treated_at):
        row = {
            "r_number": "R1",
            "first_treat_date": treated_at,
            "appointment_status": "Completed",
        }
        write_part(tmp_path, "rt_treat", [row])
        waits = queries.stream_referral_to_treatment(
            spark, str(tmp_path), warehouse.root
        )
        return values(waits, "days_to_treatment")

    referral = {"r_number": "R1", "rt_referral_date": datetime(2025, 1, 31, 9)}
    write_part(tmp_path, "rt_referral", [referral])
    assert ingest_treatment(datetime(2025, 3, 4, 9)) == [None]
    assert ingest_treatment(datetime(2025, 3, 4, 8)) == [31]
    assert ingest_treatment(datetime(2025, 1, 1)) == [31]


@pytest.mark.parametrize("inputs", ["medium_dir", "awkward_dir"])
def test_all_keyed_feeds_match_sequential_loads(spark, request, inputs, warehouse):
    folder = request.getfixturevalue(inputs)
    log = queries.stream_keyed_feeds(spark, folder, warehouse.root, close=True)
    for feed in KEYED_FEEDS:
        expected_rows, expected_log = replay_extracts(folder, feed)
        assert_same_rows(warehouse.read(feed), expected_rows)
        assert_same_rows(log.filter(log.feed == feed), expected_log)


@pytest.mark.parametrize(
    "feed, query",
    [
        ("rt_treat", queries.stream_treat_extracts),
        ("rt_referral", queries.stream_referral_extracts),
    ],
)
def test_out_of_order_files_across_restarts(
    spark, medium_dir, warehouse, tmp_path, feed, query
):
    write_part(tmp_path, feed, read_table(medium_dir, feed))
    files = [
        file for file in read_table(medium_dir, "extract_files") if file["feed"] == feed
    ]
    min_extracted_at = min(file["extracted_at"] for file in files)
    first_batch = [file for file in files if file["extracted_at"] == min_extracted_at]
    for batch in (
        first_batch,
        *split_into_batches([file for file in files if file not in first_batch]),
    ):
        write_part(tmp_path, "extract_files", batch)
        result = query(spark, str(tmp_path), warehouse.root, close=True)
    expected_rows, expected_log = replay_extracts(medium_dir, feed)
    assert_same_rows(result, expected_rows)
    assert_same_rows(warehouse.read(EXTRACT_LOG).select(*expected_log[0]), expected_log)


def test_daily_extracts_followed_by_late_file(spark, awkward_dir, warehouse, tmp_path):
    write_part(tmp_path, "rt_treat", read_table(awkward_dir, "rt_treat"))
    files = [
        row
        for row in read_table(awkward_dir, "extract_files")
        if row["feed"] == "rt_treat"
    ]
    files.sort(key=lambda file: file["extracted_at"])
    for batch in (files[:2], files[2:4], files[4:5], files[6:], files[5:6]):
        write_part(tmp_path, "extract_files", batch)
        result = queries.stream_treat_extracts(
            spark, str(tmp_path), warehouse.root, close=True
        )
        expected_rows, expected_log = replay_extracts(tmp_path, "rt_treat")
        assert UNPARTITIONED not in warehouse.snapshot().folders("rt_treat").values()
        assert_same_rows(result, expected_rows)
        assert_same_rows(
            warehouse.read(EXTRACT_LOG).select(*expected_log[0]), expected_log
        )


def test_backlog_is_applied_in_batches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("carelane.streaming.extracts._EXTRACTS_PER_JOB", 3)
    expected_rows, _ = replay_extracts(awkward_dir, "rt_treat")
    assert_same_rows(queries.stream_treat_extracts(spark, awkward_dir), expected_rows)


def make_manifest_file(*files):
    content = "".join(file["path"].rpartition("/")[2] + "\r\n" for file in files)
    feed = files[0]["feed"]
    extracted_at = files[0]["extracted_at"]
    return make_csv_file(
        feed, f"{extracted_at:%F_%H%M}.manifest", extracted_at, content
    )


@pytest.mark.parametrize("sealed_by", ["manifest", "closing"])
def test_incomplete_extract_deletes_no_rows(spark, warehouse, tmp_path, sealed_by):
    staged = [
        {ID_COLUMN: name, "first_treat_date": day(5)}
        for name in ("dropped", "east", "west")
    ]
    folder = write_inputs(tmp_path, rt_treat=staged)
    east, west = (
        make_feed_file("rt_treat", day(0), [row], row[ID_COLUMN]) for row in staged[1:]
    )

    def ingest_files(*files, close=False):
        write_part(tmp_path, "extract_files", files)
        ids = values(
            queries.stream_treat_extracts(spark, folder, warehouse.root, close),
            ID_COLUMN,
        )
        return ids, values(warehouse.read(HELD_EXTRACTS), "files", "reason")

    manifests = [make_manifest_file(east, west)] if sealed_by == "manifest" else []
    assert ingest_files(east, *manifests) == (
        ["dropped", "east", "west"],
        [(1, "not sealed")],
    )
    assert ingest_files(west, close=not manifests) == (["east", "west"], [])
    for version in range(warehouse.snapshot().number + 1):
        tables = Tables(spark, folder).over(warehouse.snapshot(version))
        assert {"east", "west"} <= set(values(tables["rt_treat"], ID_COLUMN))


def test_rejected_extract_is_never_partially_staged(spark, warehouse, tmp_path):
    folder = write_inputs(tmp_path)
    east, west = (
        make_feed_file("rt_ct", day(-1), [{ID_COLUMN: "twice"}], centre)
        for centre in (0, 1)
    )
    later_file = make_feed_file("rt_ct", day(0), [{ID_COLUMN: "sound"}])

    def ingest_files(*files):
        write_part(tmp_path, "extract_files", files)
        log = queries.stream_keyed_feeds(spark, folder, warehouse.root)
        scans = Tables(spark, folder).over(warehouse.snapshot())["rt_ct"]
        hold_reasons = values(warehouse.read(HELD_EXTRACTS), "reason")
        return values(log, "accepted"), values(scans, ID_COLUMN), hold_reasons

    expected_reasons = ["not sealed", "waits for another extract"]
    assert ingest_files(east, later_file, make_manifest_file(later_file)) == (
        [],
        [],
        expected_reasons,
    )
    assert ingest_files(west, make_manifest_file(east, west)) == (
        [False, True],
        ["sound"],
        [],
    )
    unlisted_file = make_feed_file(
        "rt_ct", day(0), [{ID_COLUMN: "unannounced"}], centre=1
    )
    assert ingest_files(unlisted_file) == ([False, True], ["sound"], ["not sealed"])


def test_manifest_marks_extract_complete_in_running_stream(spark, warehouse, tmp_path):
    file = make_feed_file("rt_ecad", day(0), [{ID_COLUMN: "new"}])
    inputs = Tables(spark, write_inputs(tmp_path, extract_files=[file]))
    ingest = ExtractIngest(inputs, warehouse)
    query = ingest.follow(inputs.stream("extract_files"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert "rt_ecad" not in warehouse.snapshot()
        write_part(tmp_path, "extract_files", [make_manifest_file(file)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read("rt_ecad"), ID_COLUMN) == ["new"]


@pytest.mark.parametrize(
    "name, source, table",
    [
        ("stream_clinic_attendance", "oncology_clinic", ATTENDANCE),
        ("stream_treatment_courses", "machine_appointments", machines.COURSES),
        ("stream_referral_to_treatment", "rt_referral", treatment_watch.WAITS),
    ],
)
def test_late_row_rewrites_only_affected_key(
    spark, warehouse, tmp_path, name, source, table
):
    timestamps = dict.fromkeys(
        ("appointment_date", "appt_start", "rt_referral_date"), day(-42)
    )
    visit = timestamps | {"record_source": "Appointment", "load_timestamp": day(0)}
    rows = [visit | {"r_number": str(n), "pas_number": str(n)} for n in range(50)]
    folder = write_inputs(tmp_path, **{source: rows})
    QUERIES[name](spark, folder, warehouse.root)
    files_before = set(warehouse.read(table).inputFiles())
    write_part(tmp_path, source, rows[:1])
    assert QUERIES[name](spark, folder, warehouse.root).count() == 50
    written = spark.read.parquet(
        *set(warehouse.read(table).inputFiles()) - files_before
    )
    assert {row[0] for row in written.collect()} == {"0"}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_empty_input_folder_produces_empty_table(spark, tmp_path, name):
    for table in INPUTS:
        (tmp_path / f"bare/{table}.parquet").mkdir(parents=True)
    result = QUERIES[name](spark, str(tmp_path / "bare"))
    assert result.collect() == []
    assert (
        result.dtypes == QUERIES[name](spark, write_inputs(tmp_path / "no rows")).dtypes
    )


def test_cli_streams_from_real_drop_folders(spark, warehouse, tmp_path):
    file = tmp_path / "drop" / "rt_ecad" / "RT_ECAD_2025-06-27_0500.csv"
    file.parent.mkdir(parents=True)
    file.write_text(
        "ctrActivityInstanceSer,ECAD,AppointmentStatus\n1,2025-07-01, open\n"
    )
    path_args = ["--input", write_inputs(tmp_path), "--warehouse", warehouse.root]
    path_args += ["--drop-dir", f"{tmp_path}/drop"]
    assert not cli.main(["follow", "extracts", *path_args, "--close"])
    assert values(warehouse.read("rt_ecad"), ID_COLUMN, "appointment_status") == [
        ("1", "OPEN")
    ]
    assert set(KEYED_FEEDS) <= set(warehouse.snapshot().tables)


def test_redelivered_workbooks_are_deduplicated(spark, medium_dir, warehouse, tmp_path):
    staged = read_table(medium_dir, "oncology_clinic")
    files = read_table(medium_dir, "clinic_workbooks")
    write_part(tmp_path, "oncology_clinic", staged)
    for batch in (files[4:], files[:7]):
        write_part(tmp_path, "clinic_workbooks", batch)
        result = queries.stream_clinic_workbooks(spark, str(tmp_path), warehouse.root)
    appended = [
        record | {"load_timestamp": file["extracted_at"]}
        for file in files
        for record in brute_force.workbook_records(file)
    ]
    assert_same_rows(result, staged + appended)


def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    spark, warehouse, tmp_path
):
    stream = Tables(spark, write_inputs(tmp_path, rt_ct=[{ID_COLUMN: "1"}])).stream(
        "rt_ct"
    )

    def append_batch(batch, transaction):
        transaction.append("copies", batch)

    def crash_before_commit(batch, transaction):
        append_batch(batch, transaction)
        raise OSError("made-up crash")

    def crash_after_commit(batch, _):
        with warehouse.change() as transaction:
            append_batch(batch, transaction)
            transaction.marks["stream:copy"] = 0
        raise OSError("made-up crash")

    for batch_handler in (crash_before_commit, crash_after_commit):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            follow("copy", stream, warehouse, batch_handler).awaitTermination()
    follow("copy", stream, warehouse, append_batch).awaitTermination()
    assert values(warehouse.read("copies"), ID_COLUMN) == ["1"]
