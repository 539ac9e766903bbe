"""Mix sources according to target weights, producing shuffled shards of whole documents.

1. Compute each source's target size from its weight, capped at a maximum number of *epochs*.
2. Hash each source's documents into *blocks* of roughly equal size. Blocks are reshuffled every
   epoch, and the source's *quota* is the number of blocks needed to reach its target.
3. Allocate the quotas to shards with a splitting tree, as disjoint ranges of the block order.
4. Send the sampled blocks' documents to their shards and shuffle within each shard.

Only the last step shuffles document text. This module uses only built-in Spark functions, and all
randomness comes from row hashes, so the result is independent of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.columns import ColumnOrName, restore_columns, row_hash, stash_columns
from carelane.llm.splitting_tree import split_quotas
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.lookup import MAX_BROADCAST_ROWS
from carelane.operators.prefix_sums import with_exclusive_prefix_sum
from carelane.session import materialize, materialize_with_count

MIN_SHARDS = 32
BLOCKS_PER_SHARD = 1024

# Prefix sums over a source's blocks are split into 4,096 hash ranges per epoch.
_RANGE_BITS = 12


class MixResult(NamedTuple):
    """The sampled ``rows`` and the ``targets`` (``source``, ``source_size``, ``target``)."""

    rows: DataFrame
    targets: DataFrame


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get a weight of zero."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code-point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def mix_sources(
    df: DataFrame,
    weight: Column,
    *,
    size: ColumnOrName,
    source: ColumnOrName = "source",
    identity: ColumnOrName = "*",
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 4096,
    shards: int | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample ``share`` of the total ``size``, split across sources in proportion to ``weight``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. A source's sampled size is within half a document of its target,
    and the sample counts of any two of its rows differ by at most one.

    Each sampled row gets an ``epoch``, a ``shard`` and a contiguous ``slot``, overwriting existing
    columns with those names. Each shard is one partition sorted by slot. By default, ``shards`` is
    chosen to give about a thousand blocks per shard. Null is treated as a regular source. Rows with
    a null or non-positive size are never sampled. Rows with the same ``identity`` are sampled
    independently, but which duplicate gets which samples is unspecified.
    """
    seeded_hash = F.xxhash64(F.lit(seed), row_hash(identity))
    stashed_df = stash_columns(
        df, name=source, size=F.greatest(size, F.lit(0)), dice=seeded_hash
    )
    sizes_df = materialize(stashed_df.select("name", "size", "dice"), "sizes")
    if duplicate_keys := find_hot_keys(KeyColumn(sizes_df, "dice", pair_limit=1)):
        rehashed_df = _disambiguate_duplicates(duplicate_keys.only(stashed_df, "dice"))
        stashed_df = duplicate_keys.without(stashed_df, "dice").union(rehashed_df)
        sizes_df = duplicate_keys.without(sizes_df, "dice").union(
            rehashed_df.select(*sizes_df.columns)
        )
    totals_df = sizes_df.groupBy(F.col("name").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    weighted_df = totals_df.withColumn("weight", weight)
    targets_df, num_sources = materialize_with_count(
        _compute_targets(weighted_df, share, max_epochs), "targets"
    )
    if num_sources <= MAX_BROADCAST_ROWS:
        targets_df = F.broadcast(targets_df)

    sampled_df = _sample_blocks(_in_blocks(sizes_df, targets_df, block_size), seed)
    blocks_df, num_blocks = materialize_with_count(sampled_df, "draws")
    shards = shards or max(MIN_SHARDS, math.ceil(num_blocks / BLOCKS_PER_SHARD))
    quotas_df = blocks_df.groupBy("source").agg(F.count("*").alias("quota"))
    assignments_df = (
        blocks_df.join(
            split_quotas(quotas_df, shards, seed).hint("merge"), ["source", "position"]
        )
        .groupBy("source", "block")
        .agg(F.collect_list(F.struct("epoch", "shard", "room")).alias("draws"))
    )

    cumulative_window = Window.partitionBy("source", "block").orderBy("dice")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shard_window = Window.partitionBy("shard").orderBy("turn")
    mixed_df = (
        _in_blocks(stashed_df, targets_df, block_size)
        .join(assignments_df.hint("merge"), ["source", "block"])
        .withColumn(
            "midpoint", F.sum("size").over(cumulative_window) - F.col("size") / 2
        )
        .select("*", F.inline("draws"))
        .filter("midpoint <= room")
        .withColumn("turn", F.xxhash64("dice", "epoch"))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "turn")
        .withColumn("slot", F.row_number().over(shard_window).cast("long") - 1)
    )
    return MixResult(
        restore_columns(mixed_df, df, "epoch", "shard", "slot"), targets_df
    )


def _disambiguate_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Rehash ``dice`` with each duplicate's index so that duplicates spread across blocks."""
    indexed_df = duplicates_df.withColumns(
        {"row": F.monotonically_increasing_id(), "one": F.lit(1)}
    )
    indexed_df = materialize(indexed_df, "repeats")
    numbered_df = with_exclusive_prefix_sum(
        indexed_df, group="dice", order="row", amount="one", name="repeat"
    )
    return numbered_df.withColumn("dice", F.xxhash64("dice", "repeat")).select(
        *duplicates_df.columns
    )


def _compute_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: weight times a common level, up to each source's cap.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that the first n are capped
    gives a candidate level for the rest, and the true level is the maximum of these candidates.
    """
    global_window = Window.partitionBy()
    ratio_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    preceding = ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_size = share * F.sum("source_size").over(global_window) - F.zeroifnull(
        F.sum("cap").over(preceding)
    )
    remaining_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    return (
        sources_df.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
        .withColumn(
            "cap", F.expr(f"double(if(weight > 0, source_size * {max_epochs}, 0))")
        )
        .withColumn("level", F.try_divide(remaining_size, remaining_weight))
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("level").over(global_window)),
        )
        .select("source", "source_size", "target")
    )


def _in_blocks(df: DataFrame, targets_df: DataFrame, block_size: int) -> DataFrame:
    """Return the rows eligible for sampling, with a ``block`` and a non-null ``source`` key."""
    return (
        df.join(targets_df, F.expr("name <=> source"))
        .filter("size > 0 and target > 0")
        .withColumn(
            "block",
            F.expr(f"pmod(dice, greatest(ceil(source_size / {block_size}), 1))"),
        )
        .withColumn("source", F.struct("name"))
    )


def _sample_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Sample blocks up to each target, with their ``position`` and remaining budget (``room``)."""
    candidates_df = (
        df.groupBy("source", "source_size", "target", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int(ceil(target / source_size)) - 1))")
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
        .withColumn("stretch", F.shiftright("turn", 64 - _RANGE_BITS))
    )
    range_keys = ["source", "epoch", "stretch"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    source_window = preceding.partitionBy("source").orderBy("epoch", "stretch")
    range_window = preceding.partitionBy(*range_keys).orderBy("turn", "block")
    offsets_df = candidates_df.groupBy(*range_keys).agg(
        F.zeroifnull(F.sum(F.count("*")).over(source_window)).alias("blocks_before"),
        F.zeroifnull(F.sum(F.sum("size")).over(source_window)).alias("size_before"),
    )
    size_before = F.col("size_before") + F.zeroifnull(F.sum("size").over(range_window))
    return (
        candidates_df.join(offsets_df, range_keys)
        .withColumn(
            "position", F.col("blocks_before") + F.count("*").over(range_window)
        )
        .withColumn("room", F.col("target") - size_before)
        .filter("room > 0")
        .select("source", "block", "epoch", "position", "room")
    )
