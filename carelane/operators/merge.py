"""Merge batches of records into a target table, independent of its storage format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.rules import classify, to_column
from carelane.operators.ranking import first_per_key

# Merge actions per key. "confirmed" rows are unchanged in the batch; "untouched" rows are absent.
ACTIONS = ("inserted", "changed", "confirmed", "untouched", "deleted")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    update_cols: Sequence[str],
    expected: Column | None = None,
) -> DataFrame:
    """Upsert a batch, returning every key from either side with its new values and ``action``.

    New keys are inserted with all columns. Existing keys update only ``update_cols``, even if the
    new values are null. Target rows that match the ``expected`` condition but are missing from the
    batch are marked as deleted. Keys must be unique and non-null on both sides.
    """
    incoming_df = batch.select(key, F.struct(*target.drop(key).columns).alias("_new"))
    joined_df = target.withColumn("_known", F.lit(True)).join(incoming_df, key, "full")
    is_deleted = F.lit(False) if expected is None else F.isnull("_new") & expected
    action = classify(
        {
            "inserted": "_known is null",
            "deleted": is_deleted,
            "untouched": "_new is null",
            "confirmed": " and ".join(
                f"`{name}` <=> _new.`{name}`" for name in update_cols
            ),
        },
        "changed",
    )

    def build_merge_expr(name: str) -> str:
        use_new = "_new is not null" if name in update_cols else "_known is null"
        return (
            name
            if name == key
            else f"if({use_new}, _new.`{name}`, `{name}`) as `{name}`"
        )

    return joined_df.withColumn("action", action).selectExpr(
        *map(build_merge_expr, target.columns), "action"
    )


def find_deleted_rows(
    target: DataFrame, batch: DataFrame, key: str, expected: Column
) -> DataFrame:
    """Return target rows that match the ``expected`` condition but are missing from the batch."""
    return target.filter(expected).join(batch.select(key).distinct(), key, "left_anti")


def get_rows_to_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Return batch rows with new keys, deduplicated within the batch so the first write wins.

    A key that contains a null never conflicts, so those rows are always inserted.
    """
    keys_not_null = F.expr(" and ".join(f"`{key}` is not null" for key in keys))
    existing_keys = target.filter(keys_not_null).select(*keys).distinct()
    deduped_df = first_per_key(batch.filter(keys_not_null), keys, arrival_cols)
    return batch.filter(~keys_not_null).unionByName(
        deduped_df.join(existing_keys, list(keys), "left_anti")
    )


def build_version_history(
    target: DataFrame,
    batches: DataFrame,
    key: str,
    update_cols: Sequence[str],
    expected: Mapping[int, Column],
) -> DataFrame:
    """Build the full row version history for a sequence of upserts in a single shuffle.

    The ``step`` column numbers ``batches`` from 1; ``target`` is step 0. ``expected`` maps each
    step that deletes rows to its delete condition (see `upsert`), which may reference only
    ``update_cols``. A version is valid from ``step`` (inclusive) to ``ended_at`` (exclusive),
    which is null for rows in the final table. A key has at most one version per step.
    """
    key_window = Window.partitionBy(key).orderBy("step")
    versions = target.withColumn("step", F.lit(0))
    versions = versions.unionByName(batches.select(*versions.columns))
    delete_steps = [
        F.when(
            F.expr(f"step < {step} and (_next is null or _next > {step})") & condition,
            step,
        )
        for step, condition in sorted(expected.items())
    ]
    history_df = versions.withColumn(
        "_next", F.lead("step").over(key_window)
    ).withColumn("_deleted_at", F.coalesce(*delete_steps, F.expr("cast(null as int)")))

    # Forward-fill insert-only columns from the key's most recent insert.
    insert_only_cols = [
        name for name in target.columns if name != key and name not in update_cols
    ]
    is_insert = F.lag(F.isnotnull("_deleted_at"), 1, True).over(key_window)
    insert_values = F.last(
        F.when(to_column("_inserted"), F.struct(*insert_only_cols)), ignorenulls=True
    )
    return (
        history_df.withColumn("_inserted", is_insert)
        .withColumn("_first", insert_values.over(key_window))
        .withColumns({name: to_column(f"_first.`{name}`") for name in insert_only_cols})
        .selectExpr(*versions.columns, "coalesce(_deleted_at, _next) as ended_at")
    )
