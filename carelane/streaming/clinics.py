"""Streaming jobs that ingest clinic workbooks and track each appointment's latest outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelane.functions.times import since_epoch
from carelane.ingest.loads import CLINIC, load_workbooks
from carelane.operators.lookup import get_distinct_keys, semi_join_keys
from carelane.sources.partitions import month_partition, collect_month_partitions
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Change, Warehouse
from carelane.sources.workbooks import workbook_files
from carelane.streaming.runner import follow

ATTENDANCE = "clinic_attendance"

_APPOINTMENT_KEY = ["pas_number", "nhs_number", "appointment_date"]
_OUTCOME_COLUMNS = [
    "appointment_attended",
    "appointment_attendance_status",
    "load_timestamp",
]


def start_workbook_stream(
    files_df: DataFrame, inputs: Tables, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each new workbook to clinic staging, using its extract time as the load timestamp."""

    def append_batch(batch_df: DataFrame, change: Change) -> None:
        load_workbooks(
            change, inputs.over(change.base)[CLINIC], batch_df, F.col("extracted_at")
        )

    return follow(
        "clinic_workbooks", workbook_files(files_df), warehouse, append_batch, every
    )


def follow_attendance(
    clinic: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each appointment's last-loaded outcome and version count into `ATTENDANCE`."""
    outcomes_df = clinic.filter("record_source = 'Appointment'")
    versions_df = outcomes_df.selectExpr(
        *_APPOINTMENT_KEY, *_OUTCOME_COLUMNS, "1L as versions"
    )
    return follow(ATTENDANCE, versions_df, warehouse, _update_attendance, every)


def _update_attendance(versions: DataFrame, change: Change) -> None:
    partition_col = month_partition("appointment_date")
    if ATTENDANCE not in change.base:
        change.append(ATTENDANCE, _get_latest_outcomes(versions), partition_col)
        return
    batch_keys_df = get_distinct_keys(versions, *_APPOINTMENT_KEY)
    existing_df = semi_join_keys(
        change.base.read(
            ATTENDANCE, collect_month_partitions(batch_keys_df, "appointment_date")
        ),
        batch_keys_df,
    )
    change.patch(
        ATTENDANCE,
        _get_latest_outcomes(versions.unionByName(existing_df)),
        _APPOINTMENT_KEY,
        partition_col,
    )


def _get_latest_outcomes(versions: DataFrame) -> DataFrame:
    sort_cols = [(-since_epoch("microsecond", "load_timestamp")).alias("age")]
    for name in _OUTCOME_COLUMNS:
        sort_cols += [F.isnull(name).alias(f"no_{name}"), name]
    return (
        versions.groupBy(*_APPOINTMENT_KEY)
        .agg(
            F.min(F.struct(*sort_cols)).alias("best"),
            F.expr("sum(versions) as versions"),
        )
        .select(
            *_APPOINTMENT_KEY,
            *(f"best.{name}" for name in _OUTCOME_COLUMNS),
            "versions",
        )
    )
