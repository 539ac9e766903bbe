"""Tests that distinct counts are exact and only candidate duplicates are compared in full."""

import re

import pytest

from carelane.ingest.rules import KEYED_FEEDS
from carelane.jobs.queries import daily_refresh_resume
from carelane.operators.repeats import count_rows
from tests.helpers import day, make_feed_file, make_dataframe, write_inputs

ROWS = [
    ("a", 1),
    ("b", 1),
    ("a", 2),
    (None, 3),
    *[("a", 1), (None, None), ("b", None)] * 2,
]


@pytest.mark.parametrize("size", [0, 2, 4, len(ROWS)])
@pytest.mark.parametrize("telling", [["key"], ["key", "count"]])
def test_counts_are_exact_regardless_of_key_columns(spark, size, telling):
    counts = count_rows(make_dataframe(spark, "key count:int", ROWS[:size]), telling)
    assert counts.collect() == [(size, len(set(ROWS[:size])))]


def test_refresh_resume_counts_rows_without_full_table_shuffle(spark, tmp_path, capsys):
    folder = write_inputs(
        tmp_path,
        machine_appointments=[
            {"activity_instance_id": str(number)} for number in range(3)
        ],
        rt_referral=[
            {"r_number": "R1"},
            {"r_number": "R1"},
            {"r_number": "R1", "nhs_number": "1"},
        ],
        extract_files=[make_feed_file(feed, day(0), []) for feed in KEYED_FEEDS],
    )
    counts = daily_refresh_resume(spark, folder)
    counts.explain()
    (shuffle_partitioning,) = re.findall("hashpartitioning.*", capsys.readouterr().out)
    assert "rt_referral_date" in shuffle_partitioning
    nonzero_counts = [row for row in counts.collect() if row.row_count]
    assert sorted(nonzero_counts) == [
        ("machine_appointments", 3, 3),
        ("rt_referral", 3, 2),
    ]
