"""Monthly partitioning, so that a change rewrites only the affected partitions of a table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column
from carelane.functions.times import month_start
from carelane.sources.warehouse import UNDATED, UNPARTITIONED


def month_partition(time: Expression) -> Column:
    """Return the month partition for a timestamp; dated partition names sort chronologically.

    The value is kept as a date, which is much cheaper than a string to compute and sort by.
    """
    return month_start(time)


def collect_month_partitions(df: DataFrame, *time_columns: Expression) -> set[str]:
    """Collect the distinct partitions in ``df``. The result is bounded by the number of months."""
    months = df.select(
        F.explode(F.array(*map(month_partition, time_columns))).alias("month")
    ).distinct()
    return {
        month or UNDATED for (month,) in months.selectExpr("string(month)").collect()
    }


def in_month_partitions(time: Expression, partitions: Collection[str]) -> Column:
    """Check whether a timestamp falls in one of ``partitions``. The result is never null."""
    dates = [
        F.lit(name).cast("date")
        for name in sorted({*partitions} - {UNDATED, UNPARTITIONED})
    ]
    return F.coalesce(month_partition(time).isin(dates), F.lit(False)) | (
        F.isnull(to_column(time)) & F.lit(UNDATED in partitions)
    )


def repartition_by_month(df: DataFrame, time: Expression) -> DataFrame:
    """Rebalance rows by month into evenly sized tasks, to avoid every task writing every month."""
    with_month = df.withColumn("_month", month_partition(time))
    return with_month.hint("rebalance", "_month").drop("_month")
