"""Tests for atomic warehouse writes and scratch paths on shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carelane.session import new_scratch_path
from carelane.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.helpers import make_dataframe, values


def test_table_can_be_replaced_by_query_over_itself(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    original_df = warehouse.read("numbers")
    warehouse.replace("numbers", original_df.filter("id > 0"))
    assert values(Warehouse(spark, warehouse.root).read("numbers"), "id") == [1, 2]
    assert (
        values(original_df, "id")
        == values(warehouse.snapshot(1).read("numbers"), "id")
        == [0, 1, 2]
    )


def test_failed_transaction_commits_nothing(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    failing_df = spark.range(100).filter("assert_true(id < 99, 'disk on fire') is null")
    with pytest.raises(Exception, match="disk on fire"), warehouse.change() as txn:
        txn.marks["done"] = 1
        txn.append("numbers", spark.range(5))
        txn.replace("others", failing_df)
    snapshot = warehouse.snapshot()
    assert (
        values(snapshot.read("numbers"), "id"),
        "others" in snapshot,
        snapshot.marks,
    ) == ([0], False, {})
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.unused_folders()
    ] == [5]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    partition_expr = F.expr("id div 10")
    with warehouse.change() as txn:
        txn.append("numbers", spark.range(5, 30, 10), partition_expr)
    untouched_files = warehouse.snapshot().read("numbers", {"0"}).inputFiles()
    with warehouse.change() as txn:
        txn.replace_partitions(
            "numbers", spark.range(11, 12), partition_expr, {"1", "2"}
        )
    assert sorted(values(warehouse.read("numbers"), "id")) == [5, 11]
    assert set(untouched_files) < set(warehouse.read("numbers").inputFiles())
    assert warehouse.snapshot().read("numbers", {"2"}).count() == 0
    assert [folder[-6:] for folder in warehouse.unused_folders()] == [
        "part=1",
        "part=2",
    ]


def test_repeated_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("carelane.sources.warehouse.MAX_FOLDERS", 2)
    for number in range(4):
        with warehouse.change() as txn:
            txn.append("numbers", spark.range(number, number + 1))
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2, 3]
    assert len(warehouse.snapshot().folders("numbers")) == 2


def test_patches_apply_in_order_and_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("carelane.sources.warehouse.MAX_FOLDERS", 3)
    expected, partition_expr = {"a": 0, "b": 0, None: 0}, F.lit("only")
    with warehouse.change() as txn:
        txn.append(
            "counts",
            make_dataframe(spark, "key n:int", [*expected.items()]),
            partition_expr,
        )
    for number, (upsert_key, delete_key) in enumerate(
        [(None, "a"), ("b", "b"), ("a", None), ("c", "b")], 1
    ):
        with warehouse.change() as txn:
            upserts_df = make_dataframe(spark, "key n:int", [(upsert_key, number)])
            txn.patch(
                "counts",
                upserts_df,
                ["key"],
                partition_expr,
                removed=make_dataframe(spark, "key", [(delete_key,)]),
            )
        expected = {key: n for key, n in expected.items() if key != delete_key} | {
            upsert_key: number
        }
        assert values(warehouse.read("counts"), "key", "n") == sorted(
            expected.items(), key=repr
        )
        assert warehouse.snapshot().number == number + 1
        assert len(warehouse.snapshot().folders("counts")) <= 3


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("first", spark.range(1))
        warehouse.replace("second", spark.range(2))
    assert set(warehouse.snapshot().tables) == {"first", "second"}
    with pytest.raises(ConcurrentWriteError), warehouse.change() as txn:
        txn.append("first", spark.range(1))
        warehouse.replace("first", spark.range(3))
    assert warehouse.read("first").count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
