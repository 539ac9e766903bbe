"""Tests that the timeline and interval operators match brute force for any choice of hot keys."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from carelane.operators import hot_keys
from carelane.operators.hot_keys import NO_KEYS, KeyColumn
from carelane.operators.intervals import (
    EventSource,
    aggregate_in_intervals,
    join_latest_containing_interval,
)
from carelane.operators.timeline import asof_join, with_next_timestamp
from tests.helpers import assert_same_rows, make_dataframe, values

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", "c", None, None]
EXTREME_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2500, 1, 1),
]


def random_time(dice, nullable=True):
    """Return a random timestamp, with frequent ties and gaps from a microsecond to centuries."""
    if dice.random() < 0.08:
        return dice.choice(
            [*EXTREME_TIMESTAMPS, None] if nullable else EXTREME_TIMESTAMPS
        )
    unit = dice.choice(["microseconds", "seconds", "minutes", "hours", "days"])
    return datetime(2025, 3, 30) + timedelta(
        **{unit: dice.randint(-9, 9) * dice.choice([1, 7])}
    )


@pytest.fixture(params=["no keys", "some keys", "every key, with salted hours"])
def hot(request, spark):
    if request.param == "no keys":
        return NO_KEYS
    keys = SKEWED_KEYS
    if request.param != "some keys":
        keys = SKEWED_KEYS * 4
        request.getfixturevalue("low_hot_limit")
    df = make_dataframe(spark, "key", [(key,) for key in keys])
    return hot_keys.find_hot_keys(KeyColumn(df, "key", pair_limit=1))


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def points(dice):
    return [
        (row_id, dice.choice(SKEWED_KEYS), random_time(dice)) for row_id in range(600)
    ]


@pytest.fixture
def spans(dice):
    starts = dict.fromkeys(
        (dice.choice(SKEWED_KEYS), random_time(dice, False)) for _ in range(400)
    )
    return [
        (*start, None if dice.random() < 0.1 else random_time(dice)) for start in starts
    ]


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join(spark, dice, points, hot, direction):
    right = [
        (
            dice.choice(SKEWED_KEYS),
            random_time(dice),
            dice.choice(["x", "y", None]),
            row_id,
        )
        for row_id in range(200)
    ]
    sign = 1 if direction == "forward" else -1

    def find_nearest_id(key, time):
        candidates = [
            (abs(ts - time), tiebreaker is None, tiebreaker or "", row_id)
            for right_key, ts, tiebreaker, row_id in right
            if key
            and time
            and ts
            and right_key == key
            and sign * (ts - time) >= timedelta()
        ]
        return min(candidates)[-1] if candidates else None

    joined = asof_join(
        make_dataframe(spark, "id:int key time:time", points),
        make_dataframe(spark, "key at:time tie found:int", right),
        key="key",
        left_time="time",
        right_time="at",
        direction=direction,
        payload=["found"],
        ties=["tie", "found"],
        hot=hot,
    )
    expected = [
        dict(id=n, key=key, time=ts, found=find_nearest_id(key, ts))
        for n, key, ts in points
    ]
    assert_same_rows(joined, expected)


def test_with_next_timestamp(spark, points, hot):
    timestamped_points = [point for point in points if point[2]]

    def build_expected_row(row_id, key, time):
        later_times = [
            ts
            for n, k, ts in timestamped_points
            if k == key and (ts, n) > (time, row_id)
        ]
        return dict(id=row_id, key=key, time=time, next=min(later_times, default=None))

    df = make_dataframe(spark, "id:int key time:time", timestamped_points)
    result = with_next_timestamp(
        df, key="key", time="time", ties=["id"], name="next", hot=hot
    )
    assert_same_rows(
        result, [build_expected_row(*point) for point in timestamped_points]
    )


def test_aggregate_in_intervals(spark, points, spans, hot):
    def build_expected_row(key, start, end):
        def get_interval_events(lookback_days):
            low = start - timedelta(lookback_days)
            high = end or datetime.max
            return [
                (n, ts)
                for n, k, ts in points
                if key and ts and k == key and low <= ts < high
            ]

        return dict(
            key=key,
            start=start,
            end=end,
            first=min((ts for _, ts in get_interval_events(0)), default=None),
            top=max((n for n, _ in get_interval_events(0)), default=None),
            least=min((n for n, _ in get_interval_events(7)), default=None),
        )

    events = make_dataframe(spark, "id:int key time:time", points)
    sources = [
        EventSource(events, "time", {"first": (F.min, "time"), "top": (F.max, "id")}),
        EventSource(events, "time", {"least": (F.min, "id")}, lookback_days=7),
    ]
    intervals = make_dataframe(spark, "key start:time end:time", spans)
    result = aggregate_in_intervals(
        intervals, sources, key="key", start="start", end="end", hot=hot
    )
    assert_same_rows(result, [build_expected_row(*span) for span in spans])


def test_join_latest_containing_interval(spark, points, spans, hot):
    def build_expected_row(row_id, key, time):
        containing_intervals = [
            (start, end)
            for interval_key, start, end in spans
            if key
            and time
            and interval_key == key
            and start <= time < (end or datetime.max)
        ]
        start, end = max(containing_intervals, default=(None, None))
        return dict(id=row_id, key=key, time=time, start=start, end=end)

    result = join_latest_containing_interval(
        make_dataframe(spark, "id:int key time:time", points),
        make_dataframe(spark, "key start:time end:time", spans),
        key="key",
        time="time",
        start="start",
        end="end",
        hot=hot,
    )
    assert_same_rows(result, [build_expected_row(*point) for point in points])


def test_salted_join_matches_unsalted_join(spark, points, hot):
    left = make_dataframe(spark, "id:int key time:time", points)
    right = make_dataframe(
        spark, "key note", [("hot", "1"), ("hot", "2"), ("a", "3"), (None, "4")]
    )
    salted = hot_keys.salted_left_join(left, right, "key", "id", hot)
    assert values(salted, "id", "note") == values(
        left.join(right, "key", "left"), "id", "note"
    )


def test_find_hot_keys_returns_keys_over_limit_including_null(spark):
    df = make_dataframe(spark, "key", [("a",)] * 4 + [("b",)] * 3 + [(None,)] * 4)
    detected_keys = hot_keys.find_hot_keys(KeyColumn(df, "key", pair_limit=3))
    assert values(detected_keys.only(df, "key").distinct(), "key") == ["a", None]
    assert hot_keys.find_hot_keys(KeyColumn(df, "key")) is NO_KEYS


@pytest.mark.parametrize("broadcast_limit", [100_000, 3])
def test_non_hot_keys_are_not_misclassified_among_many_hot_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", broadcast_limit)
    df = spark.range(61_000).selectExpr("id", "if(id < 60000, id div 5, id) as key")
    detected_keys = hot_keys.find_hot_keys(KeyColumn(df, "key", pair_limit=2))
    routed = detected_keys.route(
        "key", [df], lambda hot, subset: subset.withColumn("hot", F.lit(bool(hot)))
    )
    assert values(routed.groupBy("hot").count(), "hot", "count") == [
        (False, 1000),
        (True, 60_000),
    ]
    replica_counts = (
        detected_keys.copied(df.select("key").distinct(), "key").groupBy("key").count()
    )
    assert replica_counts.filter("count = if(key < 12000, 3, 1)").count() == 13_000


def test_hot_key_with_overlapping_intervals_is_not_quadratic(spark):
    """A naive range join of these rows would take ten billion comparisons."""
    num_rows = 100_000
    time_expr = "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, id div 10)"
    df = spark.range(num_rows).selectExpr("id", "'hot' as key", f"{time_expr} as time")
    result = aggregate_in_intervals(
        df.selectExpr("*", "cast(null as timestamp_ntz) as end"),
        [EventSource(df, "time", {"least": (F.min, "id")})],
        key="key",
        start="time",
        end="end",
        hot=hot_keys.find_hot_keys(KeyColumn(df, "key", pair_limit=200)),
    )
    assert result.filter("least = id div 10 * 10").count() == num_rows
