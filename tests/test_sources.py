"""Tests for reading CSV files, workbooks and drop folders. All test files are synthetic."""

import os
import random
from datetime import datetime

from pyspark.sql import functions as F
from carelane.sources.csv_files import filter_feed_files, read_records
from carelane.sources.layouts import LAYOUTS
from carelane.sources.drop_folders import DropFolders
from carelane.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_csv_file,
    day,
    values,
    write_inputs,
)


def build_extract_files_table(spark, folder, files):
    return Tables(spark, write_inputs(folder, extract_files=files))["extract_files"]


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(11)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é",
        "𝒳",
        "\u2028",
        "a",
        "NA",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    headers = [" ActivityNote ", "R-Number", "PASNUMBER", 'Page, "no"']
    files = []
    for file_no in range(6):
        rng.shuffle(headers)
        records = [headers, *([random_text() for _ in headers] for _ in range(60))]
        records.append(['long "",\n' * 10_000 for _ in headers])
        files.append(
            make_csv_file("rt_treat", f"RT_Treat{file_no}.csv", day(0), records)
        )
    expected = [
        record | {"path": file.path, "record_no": record_no}
        for file in brute_force.get_latest_extract(files, "rt_treat")
        for record_no, record in enumerate(file.records, start=1)
    ]
    records = read_records(
        build_extract_files_table(spark, tmp_path, files), "rt_treat"
    )
    assert len(expected) == 6 * 61
    assert_same_rows(
        records.select("path", "record_no", *LAYOUTS["rt_treat"].columns), expected
    )


def test_large_file_is_split_across_partitions_and_preserves_record_numbers(
    spark, tmp_path
):
    num_records = 6_001
    records = [
        ["R Number", "ActivityNote"],
        *([n, "two\nlines " * 20] for n in range(1, num_records + 1)),
    ]
    files = build_extract_files_table(
        spark, tmp_path, [make_csv_file("rt_treat", "RT_Treat.csv", day(0), records)]
    )
    parsed = read_records(files, "rt_treat").withColumn("task", F.spark_partition_id())
    rows = parsed.select("record_no", "r_number", "task").collect()
    assert sorted(row[:2] for row in rows) == [
        (n, str(n)) for n in range(1, num_records + 1)
    ]
    assert len({row.task for row in rows}) > 1


def test_handles_bom_empty_lines_and_ragged_records(spark, tmp_path):
    contents = [
        '\ufeff"R Number",ActivityNote\r\n\r\n1,a 5" tube\n\n2\n3,x,surplus\n""\n4,"last line"',
        "\ufeff\nR Number\n5\n",
        "R Number\n",
        "",
    ]
    files = [
        make_csv_file("rt_treat", f"{n}.csv", day(0), text)
        for n, text in enumerate(contents)
    ]
    records = read_records(
        build_extract_files_table(spark, tmp_path, files), "rt_treat"
    )
    assert values(records, "r_number", "record_no", "activity_note") == [
        ("1", 1, 'a 5" tube'),
        ("2", 2, None),
        ("3", 3, "x"),
        ("4", 5, "last line"),
        ("5", 1, None),
        (None, 4, None),
    ]


def test_feed_files_are_filtered_by_case_sensitive_file_name(spark, tmp_path):
    names = [
        "RT_CT.csv",
        "old/RT_CT_1.csv",
        "RT_CT/x.csv",
        "rt_ct.csv",
        "RT_CT.CSV",
        "A RT_CT.csv",
    ]
    files = [make_csv_file("rt_ct", name, day(0), "") for name in names]
    files.append(make_csv_file("unknown", "RT_CT.csv", day(0), ""))
    matched = filter_feed_files(
        build_extract_files_table(spark, tmp_path, files),
        ["rt_ct", "machine_appointments"],
    )
    assert values(matched, "path") == ["rt_ct/RT_CT.csv", "rt_ct/old/RT_CT_1.csv"]


def test_drop_folders_infer_feed_and_extraction_time(spark, tmp_path):
    for name in ("rt_ct/RT_CT_2025-06-27_0500_7.csv", "oncology_clinic/Clinics.xlsx"):
        file = tmp_path / name
        file.parent.mkdir()
        file.write_bytes(b"content")
        os.utime(file, (0, 1_704_067_200))
    tables = Tables(spark, "unused", DropFolders(str(tmp_path)))
    assert values(tables["extract_files"], "feed", "extracted_at") == [
        ("oncology_clinic", datetime(2024, 1, 1)),
        ("rt_ct", datetime(2025, 6, 27, 5)),
    ]
    assert values(tables["clinic_workbooks"], "content") == [b"content"]
