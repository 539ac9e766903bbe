"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.session import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, *, group: str, order: str, amount: str, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group; the first row gets 0.

    Rows are range-partitioned into blocks that are summed independently, so only a group's block
    totals go to a single task. ``group`` must be non-null and ``order`` unique within it.
    """
    partitioned_df = df.repartitionByRange(group, order).withColumn(
        "_block", F.spark_partition_id()
    )
    # Materialise the blocks because range boundaries can change between evaluations.
    blocks = materialize(partitioned_df, "blocks")
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_offset = F.sum(F.sum(amount)).over(
        preceding.partitionBy(group).orderBy("_block")
    )
    sum_within_block = F.sum(amount).over(
        preceding.partitionBy(group, "_block").orderBy(order)
    )
    offsets_df = blocks.groupBy(group, "_block").agg(block_offset.alias("_carried"))
    return (
        blocks.join(offsets_df, [group, "_block"])
        .withColumn(name, F.zeroifnull("_carried") + F.zeroifnull(sum_within_block))
        .select(*df.columns, name)
    )
