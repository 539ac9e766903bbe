"""Tests for ranking, merging, range lookup, prefix sums and connected components."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carelane.operators import merge, ranking, reshape
from carelane.operators.components import connected_components
from carelane.operators.lookup import broadcast_if_small, range_lookup
from carelane.operators.prefix_sums import with_exclusive_prefix_sum
from tests.helpers import assert_same_rows, day, collect_dicts, make_dataframe, values


def test_keep_latest_prefers_null_timestamp_and_highest_tiebreaker(spark):
    rows = [
        ("a", day(2), 1),
        ("a", None, 2),
        ("a", day(1), 3),
        ("b", day(1), 4),
        ("b", day(1), 5),
    ]
    latest = ranking.keep_latest(
        make_dataframe(spark, "id t:time n:int", rows), ["id"], "t", ["n"]
    )
    assert values(latest, "n") == [2, 5]


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_assert_unique_raises_on_duplicate_or_null_keys(spark, keys):
    with pytest.raises(PySparkException, match="id is null or not unique"):
        ranking.assert_unique(
            make_dataframe(spark, "id", [(key,) for key in keys]), "id"
        ).collect()


def test_distinct_concat_sorts_and_returns_null_for_all_null_group(spark):
    df = make_dataframe(
        spark, "k v", [("x", "b"), ("x", "a"), ("x", "b"), ("x", None), ("y", None)]
    )
    concatenated = df.groupBy("k").agg(reshape.distinct_concat("v", ";").alias("v"))
    assert values(concatenated, "k", "v") == [("x", "a;b"), ("y", None)]


def test_upsert_overwrites_only_the_named_columns_even_with_null(spark):
    existing = [
        ("1", "old", None),
        ("2", "same", "x"),
        ("3", "due", "x"),
        ("4", None, "x"),
    ]
    batch = [("1", None, "ignored"), ("2", "same", "ignored"), ("5", "due", "y")]
    input_dfs = (
        make_dataframe(spark, "id state fixed", rows) for rows in (existing, batch)
    )
    merged = merge.upsert(*input_dfs, "id", ["state"], expected=F.col("state") == "due")
    assert values(merged, *merged.columns) == [
        ("1", None, None, "changed"),
        ("2", "same", "x", "confirmed"),
        ("3", "due", "x", "deleted"),
        ("4", None, "x", "untouched"),
        ("5", "due", "y", "inserted"),
    ]


def test_first_write_wins_and_null_keys_never_conflict(spark):
    existing = make_dataframe(spark, "a b n:int", [("x", "1", 0), ("x", None, 0)])
    rows = [("x", "1", 1), ("x", "2", 3), ("x", "2", 2), ("x", None, 4), ("x", None, 5)]
    inserts = merge.get_rows_to_insert(
        existing, make_dataframe(spark, "a b n:int", rows), ["a", "b"], ["n"]
    )
    assert values(inserts, "n") == [2, 4, 5]


def test_version_history_matches_sequential_merges(spark):
    rng = random.Random(3)
    existing, *batches = [
        [
            (key, rng.choice([1, 2, 3, None]), step, step)
            for key in rng.sample(range(60), 25)
        ]
        for step in range(7)
    ]
    delete_state_by_step = {1: 1, 2: 2, 4: 1, 6: 3}
    schema = "id:int state:int fixed:int step:int"
    history = merge.build_version_history(
        make_dataframe(spark, schema, existing).drop("step"),
        make_dataframe(spark, schema, [row for batch in batches for row in batch]),
        "id",
        ["state"],
        {step: F.col("state") == state for step, state in delete_state_by_step.items()},
    )
    versions = collect_dicts(history)
    expected = {key: (state, fixed) for key, state, fixed, _ in existing}
    for step, batch in enumerate(batches, start=1):
        upserts = {
            key: (state, expected.get(key, (0, fixed))[1])
            for key, state, fixed, _ in batch
        }
        expected = {
            key: row
            for key, row in expected.items()
            if row[0] != delete_state_by_step.get(step, 0)
        } | upserts
        active_versions = [
            row for row in versions if row["step"] <= step < (row["ended_at"] or 99)
        ]
        assert len(active_versions) == len(expected)
        assert {
            row["id"]: (row["state"], row["fixed"]) for row in active_versions
        } == expected


def test_range_lookup_matches_brute_force(spark):
    rng = random.Random(5)
    codes = ["".join(rng.choices(" ACc19é𝒳", k=rng.randrange(4))) for _ in range(200)]
    ranges = [(*rng.sample(codes, 2), rank) for rank in range(12)]
    result = range_lookup(
        make_dataframe(spark, "code", [(code,) for code in [*codes, None]]),
        make_dataframe(
            spark, "low high rank:int", [*ranges, ("", None, -1), (None, "z", -1)]
        ),
        code="code",
        low="low",
        high="high",
        precedence=["rank"],
    )
    matches = {
        code: [rank for low, high, rank in ranges if low <= code <= high]
        for code in codes
    }
    expected = [
        dict(code=code, rank=min(ranks)) for code, ranks in matches.items() if ranks
    ]
    assert_same_rows(result.select("code", "rank"), expected)


def test_lookup_over_row_limit_is_returned_without_broadcast(spark):
    lookup = spark.range(4)
    assert broadcast_if_small(lookup, max_rows=3) is lookup
    assert values(broadcast_if_small(lookup, max_rows=4), "id") == [0, 1, 2, 3]


def test_prefix_sums_accumulate_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (group, f"{number:03}", number % 4) for group in "ab" for number in range(100)
    ]
    result = with_exclusive_prefix_sum(
        make_dataframe(session, "g o n:int", rows[::-1]),
        group="g",
        order="o",
        amount="n",
        name="before",
    )
    expected = [
        dict(
            g=g,
            o=o,
            n=n,
            before=sum(
                other_n
                for other_g, other_o, other_n in rows
                if other_g == g and other_o < o
            ),
        )
        for g, o, n in rows
    ]
    assert_same_rows(result, expected)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = [(f"c{number:02}", f"c{number + 1:02}") for number in range(40)]
    star = [(f"s{number}", "s") for number in range(50)]
    edges = make_dataframe(spark, "a b", [*chain, *star, *star, ("lone", "lone")])
    members = {}
    for row in connected_components(edges).collect():
        members.setdefault(row.component, []).append(row.node[0])
    assert sorted(members.values()) == [["c"] * 41, ["l"], ["s"] * 51]


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(make_dataframe(spark, "a b", [])).collect() == []
