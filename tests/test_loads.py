"""Test loads against a brute-force reference implementation and on edge cases."""

import pytest

from carelane.clock import DEFAULT_CLOCK
from carelane.ingest import loads, queries
from carelane.sources.layouts import LAYOUTS
from carelane.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    TODAY,
    assert_same_rows,
    make_csv_file,
    day,
    collect_dicts,
    make_feed_file,
    read_table,
    values,
    write_inputs,
    write_part,
)

LOADS = {
    "rt_referral": queries.load_rt_referral,
    "rt_booking": queries.load_booking,
    "rt_ecad": queries.load_ecad,
    "rt_ct": queries.load_ct,
    "rt_treat": queries.load_treat,
    "machine_appointments": queries.load_machine_appointments,
    "oncology_intake": queries.load_oncology_intake,
    "oncology_clinic": queries.load_clinic_csv,
}
ID_COLUMN = "activity_instance_id"


def load(warehouse, folder, feed):
    with warehouse.change() as txn:
        tables = Tables(warehouse.spark, folder, stored=txn.base)
        if feed == "workbooks":
            return loads.load_newest_workbooks(txn, tables, DEFAULT_CLOCK)
        return loads.load_newest(txn, tables, feed, DEFAULT_CLOCK)


@pytest.mark.parametrize("feed", LOADS)
@pytest.mark.parametrize("inputs", ["medium_dir", "awkward_dir"])
def test_load_matches_brute_force(spark, request, inputs, feed):
    folder = request.getfixturevalue(inputs)
    extract = brute_force.get_latest_extract(read_table(folder, "extract_files"), feed)
    expected = brute_force.load(read_table(folder, feed), extract, TODAY)
    assert_same_rows(LOADS[feed](spark, folder), expected)


def test_merge_is_idempotent(warehouse, small_dir):
    assert load(warehouse, small_dir, "rt_treat").changed > 0
    first_load_rows = collect_dicts(warehouse.read("rt_treat"))
    report = load(warehouse, small_dir, "rt_treat")
    assert (report.inserted, report.changed, report.deleted) == (0, 0, 0)
    assert_same_rows(warehouse.read("rt_treat"), first_load_rows)


def test_incremental_merge_rewrites_only_affected_partitions(warehouse, tmp_path):
    time_column = "first_treat_date"
    offsets = {"old": -300, "moved": -200, "dropped": 60}
    staged_rows = [
        {ID_COLUMN: record_id, time_column: day(days)}
        for record_id, days in offsets.items()
    ]
    first_extract = make_feed_file("rt_treat", day(-1), staged_rows[2:])
    folder = write_inputs(tmp_path, rt_treat=staged_rows, extract_files=[first_extract])
    load(warehouse, folder, "rt_treat")
    first_load_files = set(warehouse.read("rt_treat").inputFiles())
    write_part(
        tmp_path,
        "extract_files",
        [make_feed_file("rt_treat", day(0), [{ID_COLUMN: "moved"}])],
    )
    report = load(warehouse, folder, "rt_treat")
    assert (report.inserted, report.changed, report.deleted) == (0, 1, 1)
    assert values(warehouse.read("rt_treat"), ID_COLUMN, time_column) == [
        ("moved", None),
        ("old", day(-300)),
    ]
    assert len(first_load_files & set(warehouse.read("rt_treat").inputFiles())) == 1


def test_reloading_referrals_appends_only_rows_with_null_key_columns(
    warehouse, tmp_path
):
    records = [{"nhs_number": "1", "rt_referral_date": day(0)}, {"nhs_number": "2"}]
    folder = write_inputs(
        tmp_path, extract_files=[make_feed_file("rt_referral", day(0), records)]
    )
    load(warehouse, folder, "rt_referral")
    first_load_files = set(warehouse.read("rt_referral").inputFiles())
    assert load(warehouse, folder, "rt_referral").inserted == 1
    assert values(warehouse.read("rt_referral"), "nhs_number") == ["1", "2", "2"]
    assert first_load_files < set(warehouse.read("rt_referral").inputFiles())


@pytest.mark.parametrize(
    "feed, time, gone, kept",
    [
        (
            "rt_treat",
            "first_treat_date",
            [day(-1), day(90)],
            [day(-1, -1), day(90, 1), None],
        ),
        ("rt_ecad", "ecad", [day(-90), day(900)], [day(-90, -1), None]),
    ],
)
def test_deletes_apply_only_within_date_window(
    warehouse, tmp_path, feed, time, gone, kept
):
    staged_rows = [
        {ID_COLUMN: str(timestamp or "undated"), time: timestamp}
        for timestamp in gone + kept
    ]
    file = make_feed_file(feed, day(0), [{ID_COLUMN: "new"}])
    report = load(
        warehouse,
        write_inputs(tmp_path, extract_files=[file], **{feed: staged_rows}),
        feed,
    )
    remaining = values(warehouse.read(feed).filter(f"{ID_COLUMN} != 'new'"), time)
    assert (set(remaining), report.deleted) == (set(kept), len(gone))


@pytest.mark.parametrize(
    "feed, centres, problem",
    [
        ("rt_treat", [[]], None),
        ("rt_treat", [[{ID_COLUMN: " None "}, {ID_COLUMN: "NA"}]], None),
        (
            "rt_treat",
            [[{ID_COLUMN: "2"}], "ctractivityinstanceser\n3\n"],
            "required columns are missing",
        ),
        (
            "rt_ct",
            [[{ID_COLUMN: "2"}], [{ID_COLUMN: "2"}]],
            "2 records have an unusable or repeated id",
        ),
        ("rt_ct", [[{ID_COLUMN: "2"}, {ID_COLUMN: "NULL"}]], "unusable or repeated id"),
        ("oncology_intake", [[{"source_id": "2.5"}]], "unusable or repeated id"),
        (
            "oncology_intake",
            [[{"source_id": "1"}], "Name\nMade Up\n"],
            "unusable or repeated id",
        ),
        ("rt_referral", ["NHSNumber\n1\n"], "missing: rt_referral_date"),
    ],
)
def test_empty_and_rejected_extracts_leave_table_unchanged(
    warehouse, tmp_path, feed, centres, problem
):
    files = [
        make_feed_file(feed, day(0), content, centre)
        for centre, content in enumerate(centres)
    ]
    files.append(make_feed_file(feed, day(-1), [{LAYOUTS[feed].columns[0]: "9"}]))
    staged_rows = [{ID_COLUMN: "1", "source_id": 7, "first_treat_date": day(1)}]
    folder = write_inputs(tmp_path, extract_files=files, **{feed: staged_rows})
    report = load(warehouse, folder, feed)
    assert problem in report.problem if problem else report.problem is None
    assert_same_rows(warehouse.read(feed), read_table(folder, feed))


def test_missing_ids_default_to_row_index_across_files(spark, tmp_path):
    contents = ["Name\na\nb\n", "ID,Name\n70,c\n", "Name\n", "Name\nd\n"]
    files = [
        make_feed_file("oncology_intake", day(0), text, i)
        for i, text in enumerate(contents)
    ]
    loaded_df = queries.load_oncology_intake(
        spark, write_inputs(tmp_path, extract_files=files)
    )
    assert values(loaded_df, "patient_name", "source_id") == [
        ("a", 0),
        ("b", 1),
        ("c", 70),
        ("d", 3),
    ]


def test_load_fails_when_no_file_name_matches_feed(spark, tmp_path):
    unmatched_file = make_csv_file("rt_ct", "Copy of RT_CT.csv", day(0), "")
    with pytest.raises(loads.LoadError, match="rt_ct has no extract"):
        queries.load_ct(spark, write_inputs(tmp_path, extract_files=[unmatched_file]))


def test_only_latest_workbooks_are_appended(spark, medium_dir):
    appended_rows = brute_force.get_latest_workbook_rows(
        read_table(medium_dir, "clinic_workbooks")
    )
    assert appended_rows
    expected = read_table(medium_dir, "oncology_clinic") + appended_rows
    assert_same_rows(queries.load_clinic_workbook(spark, medium_dir), expected)


def test_workbook_load_is_idempotent(warehouse, small_dir):
    assert load(warehouse, small_dir, "workbooks").inserted > 0
    first_load_count = warehouse.read("oncology_clinic").count()
    assert load(warehouse, small_dir, "workbooks").inserted == 0
    assert warehouse.read("oncology_clinic").count() == first_load_count


def test_workbook_load_succeeds_without_workbooks(spark, tmp_path):
    folder = write_inputs(tmp_path, oncology_clinic=[{"surname": "Made Up"}])
    assert values(queries.load_clinic_workbook(spark, folder), "surname") == ["Made Up"]
