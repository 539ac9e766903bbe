"""Exactly-once micro-batch writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carelane.sources.warehouse import Change, Warehouse


def follow(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Change], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``process_batch`` to each micro-batch exactly once.

    The batch ID is committed atomically with the tables, so a committed batch that Spark replays
    after a crash is skipped. If ``every`` sets a trigger interval, such as ``"1 minute"``, the query
    keeps running; otherwise it stops after processing all available data. In both cases it resumes
    from its checkpoint.
    """
    batch_id_key = f"stream:{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as change:
            if change.base.marks.get(batch_id_key, -1) < batch_id:
                process_batch(batch_df, change)
                change.marks[batch_id_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
