"""Tests that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelane.llm import queries
from carelane.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import assert_same_rows, collect_dicts, read_table, values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    get_physical_plan,
    with_extra_columns,
)


def expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_document_shards_query_assigns_each_document_once(spark, any_dir):
    def build_expected_row(doc):
        content = (doc["text"] or "").encode()
        metadata = dict(size=len(content) + 8, text_crc32=zlib.crc32(content))
        return dict(doc_id=doc["doc_id"], **metadata, law="rows", grown_shard=None)

    rows = collect_dicts(queries.document_shards(spark, any_dir))
    assert sorted(
        (row.pop("shard"), row.pop("slot")) for row in rows
    ) == expected_shard_positions(len(rows), 24)
    assert_same_rows(rows, map(build_expected_row, read_table(any_dir, "documents")))


def test_skewed_partitions_are_shuffled_in_one_exchange(spark):
    df = spark.range(0, 40_000, numPartitions=20).filter(
        "id < 9000 or id % 97 = 0 and id > 30000"
    )
    sharded = shuffle_into_shards(df, 7, seed=3)
    assert get_physical_plan(sharded).count("Exchange") == 1
    assignments = np.array(sorted(sharded.collect()))
    assert sorted(map(tuple, assignments[:, 1:])) == expected_shard_positions(
        df.count(), 7
    )
    assert np.abs(np.corrcoef(assignments.T) - np.eye(3)).max() < 0.04
    assert (assignments == sorted(shuffle_into_shards(df, 7, seed=3).collect())).all()
    assert (assignments != sorted(shuffle_into_shards(df, 7, seed=4).collect())).any()


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    counts = {0: 5_000_000_000, 3: 1, 4: 70_000, 9: 3_000_000_001, 11: 12}
    matrix = CommunicationMatrix(counts, shards=5, pieces_per_shard=3, seed=1)
    cells = np.array([matrix.row(sender) for sender in range(len(counts))])
    assert cells.min() >= 0 and cells.sum(axis=1).tolist() == list(counts.values())
    shard_sizes = cells.sum(axis=0).reshape(5, 3).sum(axis=1)
    assert shard_sizes.tolist() == [1_600_014_003] * 4 + [1_600_014_002]


def test_all_permutations_are_equally_likely():
    row_ids = pa.array([0, 1, 1 << 33, 2 << 33])

    def sample_permutation(seed):
        assignments = (
            CommunicationMatrix({0: 2, 1: 1, 2: 1}, 2, 1, seed)
            .deal(row_ids)
            .to_pylist()
        )
        return tuple(
            sorted(
                range(4),
                key=lambda i: (assignments[i]["shard"], assignments[i]["turn"]),
            )
        )

    observed = Counter(map(sample_permutation, range(2400)))
    assert len(observed) == 24
    assert sum((count - 100) ** 2 / 100 for count in observed.values()) < 50


def test_samples_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    population = np.array([500, 300, 0, 200])
    samples = np.array(
        [sample_hypergeometric(rng, population, 400) for _ in range(3000)]
    )
    shares = population / 1000
    assert samples.mean(axis=0) == pytest.approx(400 * shares, abs=0.5)
    assert samples.var(axis=0) == pytest.approx(
        400 * shares * (1 - shares) * 600 / 999, rel=0.1
    )


def test_handles_column_name_collisions(spark):
    docs = with_extra_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS),
        "place piece turn first_slot Shard slot",
    )
    sharded = shuffle_into_shards(docs, 3)
    actual, expected = (df.drop("shard", "slot").collect() for df in (sharded, docs))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert values(sharded, "shard", "slot") == expected_shard_positions(
        len(EDGE_CASE_DOCUMENTS), 3
    )


def test_written_files_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(1000), 4), str(tmp_path / "shards"))
    for shard in range(4):
        files = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
        assert all(part == sorted(part) for part in slots)
        assert sorted(slot for part in slots for slot in part) == list(range(250))
