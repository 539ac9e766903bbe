"""Edge-case tests for column functions."""

from datetime import date, datetime
from hashlib import md5

import pytest

from carelane.functions import rules, text, times
from carelane.functions.times import TimeFormat
from tests.helpers import make_dataframe


def assert_expression_results(spark, schema, expression, cases):
    """Check the expression against each case: its input values followed by the expected result."""
    rows = (
        make_dataframe(spark, schema, [case[:-1] for case in cases])
        .select(expression)
        .collect()
    )
    assert [row[0] for row in rows] == [case[-1] for case in cases]


def test_strip_removes_all_leading_and_trailing_whitespace(spark):
    cases = [
        (" \ta \n b\r\n", "a \n b"),
        ("\u00a0x\u3000", "x"),
        (" \t", ""),
        (None, None),
    ]
    assert_expression_results(spark, "a", text.strip("a"), cases)


def test_blank_to_null_treats_only_spaces_as_blank(spark):
    assert_expression_results(
        spark, "a", text.blank_to_null("a"), [("  ", None), ("\t", "\t"), (" a ", "a")]
    )


def test_null_markers_require_exact_match(spark):
    cases = [
        ("NA", None),
        ("", None),
        ("#N/A N/A", None),
        (" NA", " NA"),
        ("none", "none"),
    ]
    assert_expression_results(spark, "a", text.marker_to_null("a"), cases)


def test_clean_id_trims_and_nulls_invalid_ids(spark):
    assert_expression_results(
        spark, "a", text.clean_id("a"), [(" 7\t", "7"), (" None ", None), (" ", None)]
    )


def test_code_prefix_is_not_trimmed(spark):
    assert_expression_results(
        spark,
        "a",
        text.code_prefix("a"),
        [("c5.09", "C50"), (" C50", " C5"), (None, None)],
    )


def test_hash_key_drops_trailing_zeros_from_fractional_seconds(spark):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 120000)
    cases = [
        ("9", timestamp, md5(b"92024-01-02 03:04:05.12").hexdigest()),
        (None, timestamp, None),
    ]
    assert_expression_results(spark, "a t:time", text.hash_key("a", "t"), cases)


@pytest.mark.parametrize(
    "accepted, readable, unreadable",
    [
        (
            TimeFormat.ISO,
            # The first timestamp falls in a DST gap in the session time zone.
            {
                "2024-03-31 01:30": datetime(2024, 3, 31, 1, 30),
                "2024-02-29": datetime(2024, 2, 29),
            },
            [
                "2023-02-29",
                "2024-1-2",
                " 2024-01-02",
                "2024-01-02\n",
                "2024-01-02 24:00",
                "today",
            ],
        ),
        (
            TimeFormat.ISO_DATE,
            {"2024-02-03": datetime(2024, 2, 3)},
            ["2024-02-03 10:00", "2024-02-03T10:00:00Z", "0000-01-01"],
        ),
        (
            TimeFormat.DAY_FIRST,
            {
                "03/04/2024": datetime(2024, 4, 3),
                "1/2/2024 09:05": datetime(2024, 2, 1, 9, 5),
            },
            ["31/02/2024", "2024-02-03", "1/2/24", "1/2/2024 9:05"],
        ),
    ],
)
def test_parse_time(spark, accepted, readable, unreadable):
    cases = [*readable.items(), *((raw_value, None) for raw_value in unreadable)]
    assert_expression_results(spark, "a", times.parse_time("a", accepted), cases)


def test_parse_serial_time_rounds_to_nearest_second(spark):
    cases = [
        ("45818.541666", datetime(2025, 6, 10, 13)),
        ("9900882342", None),
        ("1e300", None),
    ]
    assert_expression_results(spark, "a", times.parse_serial_time("double(a)"), cases)


def test_calendar_elapsed_and_forward_days_differ(spark):
    start = datetime(2024, 3, 1, 9)
    ends = [
        datetime(2024, 5, 1, 8),
        datetime(2024, 5, 1, 9),
        datetime(2024, 2, 28, 21),
        None,
    ]
    for count_days, expected in [
        (times.calendar_days, [61, 61, -2, None]),
        (times.elapsed_days, [60, 61, -1, None]),
        (times.forward_days, [60, 61, None, None]),
    ]:
        cases = [(start, end, days) for end, days in zip(ends, expected)]
        assert_expression_results(spark, "a:time b:time", count_days("a", "b"), cases)


def test_weeks_start_on_monday(spark):
    cases = [
        (datetime(2024, 1, 7, 23), date(2024, 1, 1)),
        (datetime(2024, 1, 8), date(2024, 1, 8)),
    ]
    assert_expression_results(spark, "t:time", times.week_start("t"), cases)


def test_bucketize_assigns_null_to_last_bucket(spark):
    bucket_expr = rules.bucketize("a", {"low": 1, "middle": 2}, "high")
    assert_expression_results(
        spark,
        "a:int",
        bucket_expr,
        [(1, "low"), (2, "middle"), (3, "high"), (None, "high")],
    )


def test_percentage_rounds_half_away_from_zero(spark):
    cases = [
        (23, 80, 28.8),
        (-23, 80, -28.8),
        (1, 3, 33.3),
        (2**62, 2**61, 200.0),
        (None, 1, None),
    ]
    assert_expression_results(spark, "a:long b:long", rules.percentage("a", "b"), cases)
