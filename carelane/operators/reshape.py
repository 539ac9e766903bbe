"""Helpers for unions, repartitioning, local DataFrames and aggregations that Spark lacks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelane.session import estimate_size_bytes

_REPARTITION_BYTES = 16 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames as in `union_by_name`, recording each one's name in ``tag_col``."""
    return union_by_name(
        df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items()
    )


def repartition_across_cores(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition across all cores, for work that costs far more than the input size suggests."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions_by_size = min(
        shuffle_partitions, estimate_size_bytes(df) // _REPARTITION_BYTES
    )
    return df.repartition(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), *cols
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimiser knows its exact size."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def distinct_concat(col_name: str, separator: str) -> Column:
    """Concatenate a group's distinct non-null strings in ascending order; null if it has none."""
    values = F.sort_array(F.collect_set(col_name))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def cube_with_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate over every subset of ``keys``; ``is_total`` marks the grand total row.

    Unlike a plain cube, this returns a grand total even for empty input, by adding an all-null
    placeholder row. The aggregations must therefore ignore nulls, which rules out ``count(*)``.
    """
    placeholder = df.sparkSession.sql("select false as _real")
    return (
        union_by_name([df.withColumn("_real", F.lit(True)), placeholder])
        .cube(*keys)
        .agg(
            F.expr(f"grouping_id() = {2 ** len(keys) - 1} as is_total"),
            F.expr("bool_or(_real) as _real"),
            *agg_exprs,
        )
        .filter("_real or is_total")
        .drop("_real")
    )
