"""Spark session set-up, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Query plans are wide and share many stages, so explain and codegen overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("carelane")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the cluster shares"
            )
        root = tempfile.mkdtemp(prefix="carelane-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so that it survives executor loss."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr("count(*) as total")), prefix
    )
    return materialized_df, observation.get["total"]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``; for a table, this is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, cancelling pending ones on failure."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
