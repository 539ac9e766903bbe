"""Tests for source mixing targets (whole documents) and hypergeometric quota splitting."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelane.llm import queries
from carelane.llm.columns import word_count
from carelane.llm.mixing import cycling_weights, fixed_weights, mix_sources
from carelane.llm.splitting_tree import split_quotas
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_dataframe,
    read_table,
    values,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    get_physical_plan,
    with_extra_columns,
    split_words,
)


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(sources, cycle((1, 2, 3)))), {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3.0 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_source_mix_query_meets_targets(spark, any_dir):
    docs = read_table(any_dir, "documents")
    doc_sizes = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"]))) for doc in docs
    ]
    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    targets = compute_reference_targets(sizes)

    rows = collect_dicts(queries.source_mix(spark, any_dir))
    assert_same_rows(
        (
            {name: row[name] for name in ("doc_id", "size", "source_size", "target")}
            for row in rows
        ),
        (
            dict(doc_id=i, size=n, source_size=sizes[s], target=targets[s])
            for i, s, n in doc_sizes
        ),
    )
    by_source = defaultdict(list)
    for row in rows:
        assert row["taken"] in {epochs * row["size"] for epochs in range(4)}
        by_source[row["source_size"], row["target"]].append((row["size"], row["taken"]))
    for (_, target), source_docs in by_source.items():
        assert (
            abs(sum(taken for _, taken in source_docs) - target)
            <= max(source_docs)[0] / 2
        )


def test_skewed_sources_respect_epoch_cap_and_shard_evenly(spark):
    source_expr = "case when id < 100 then 'rare' when id < 3000 then null else 'hot' end as source"
    df = spark.range(12_000).selectExpr("id", source_expr, "10 as words")
    weights = fixed_weights({"hot": 1, None: 2, "rare": 5})

    def build_mix(df, seed=0):
        return mix_sources(
            df, weights, size="words", block_size=50, shards=6, seed=seed
        )

    mix = build_mix(df)
    targets = {"rare": 3000, None: 78_000, "hot": 39_000}
    assert dict(values(mix.targets, "source", "target")) == targets
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(mix.rows)
    )

    sampled = mix.rows.collect()
    assert Counter(row.source for row in sampled) == {
        name: n / 10 for name, n in targets.items()
    }
    assert len({(row.id, row.epoch) for row in sampled}) == len(sampled)
    epoch_counts = {
        (source, n) for (source, _), n in Counter(row[1::-1] for row in sampled).items()
    }
    assert epoch_counts == {("rare", 3), (None, 2), (None, 3), ("hot", 1)}
    for shard in range(6):
        slots, is_hot = np.array(
            [(r.slot, r.source == "hot") for r in sampled if r.shard == shard]
        ).T
        assert sorted(slots) == list(range(len(slots))) and 1800 < len(slots) < 2200
        assert is_hot.mean() == pytest.approx(0.325, abs=0.08)
        assert abs(np.corrcoef(slots, is_hot)[0, 1]) < 0.08
    ordered_ids = [
        row.id for row in sorted(sampled, key=lambda row: (row.shard, row.slot))
    ]
    assert [row.id for row in mix.rows.select("id").collect()] == ordered_ids
    assert set(build_mix(df.repartition(3)).rows.collect()) == set(sampled)
    assert set(build_mix(df, seed=1).rows.collect()) != set(sampled)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    df = spark.range(6000).selectExpr(
        "greatest(id, 2000) as id", "'a' as source", "5 as words"
    )

    def collect_assignments(df):
        mix = mix_sources(df, cycling_weights(1), size="words", block_size=20, shards=4)
        return sorted(mix.rows.select("id", "shard", "slot").collect())

    assignments = collect_assignments(df)
    duplicates_per_shard = Counter(row.shard for row in assignments if row.id == 2000)
    assert (
        sum(duplicates_per_shard.values()) == 2001
        and max(duplicates_per_shard.values()) < 600
    )
    assert collect_assignments(df.repartition(3)) == assignments


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_split_quotas_assigns_each_position_once(spark, shards):
    quotas = {"a": 61, "b": 1, "c": 0, "d": 20}
    assignments = split_quotas(
        make_dataframe(spark, "source quota:int", [*quotas.items()]), shards, 0
    ).collect()
    expected = [
        (name, position) for name, quota in quotas.items() for position in range(quota)
    ]
    assert sorted((row.source, row.position) for row in assignments) == expected
    assert Counter(row.shard for row in assignments) == Counter(
        n % shards for n in range(82)
    )


def test_source_counts_per_shard_are_hypergeometric(spark):
    quotas = make_dataframe(
        spark, "source quota:int", [("a", 3000), ("b", 6000), ("c", 9000)]
    )
    by_shard = split_quotas(quotas, 3000, seed=2).groupBy("shard")
    observed = Counter(
        count for _, count in by_shard.agg(F.expr("count_if(source = 'b')")).collect()
    )
    for count in range(7):
        probability = (
            math.comb(6000, count) * math.comb(12_000, 6 - count) / math.comb(18_000, 6)
        )
        assert abs(observed[count] - 3000 * probability) < 4 * math.sqrt(
            3000 * probability
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    extra_columns = "name size dice block target source_size room draws Shard epoch"
    docs = with_extra_columns(make_documents(spark, EDGE_CASE_DOCUMENTS), extra_columns)
    mix = mix_sources(
        docs, cycling_weights(1), size=word_count("text"), share=5, max_epochs=2
    )
    preserved_columns = [
        name for name in docs.columns if name not in ("Shard", "epoch")
    ]
    assert mix.rows.columns == [*preserved_columns, "epoch", "shard", "slot"]
    sampled = mix.rows.collect()
    non_blank_docs = [row for row in EDGE_CASE_DOCUMENTS if split_words(row[1])]
    assert Counter(row[:4] for row in sampled) == Counter(non_blank_docs * 2)
    assert {(row.size, row.target, row.block) for row in sampled} == {
        ("size", "target", "block")
    }


def test_excludes_sources_without_weight_or_size(spark):
    df = make_dataframe(
        spark, "source n:int", [("a", 5), ("b", 5), ("c", None), ("c", -4), ("d", 0)]
    )
    mix = mix_sources(df, fixed_weights({"a": 0.1, "c": 0.7, "d": 0.3}), size="n")
    assert values(mix.rows, "source", "epoch") == [("a", 0), ("a", 1)]
    assert mix_sources(df, fixed_weights({}), size="n").rows.collect() == []
