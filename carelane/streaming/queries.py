"""Streaming query entry points that process all available input and return the stored result.

When rerun with the same ``warehouse_dir``, a query resumes from its checkpoint and reads only new
files. Without one, it starts from the beginning in a scratch warehouse.

A resumable warehouse may still receive more files, so its extracts wait for their manifests unless
``close`` is set. A scratch run assumes that its input directory is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelane.ingest.loads import CLINIC
from carelane.ingest.rules import KEYED_FEEDS
from carelane.operators.reshape import create_local_dataframe
from carelane.plans.machines import daily_capacity, diary_entries
from carelane.sources.schemas import STAGING, parse_schema
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Warehouse
from carelane.streaming import clinics, machines, treatment_watch
from carelane.streaming.extracts import EXTRACT_LOG, LOG_SCHEMA, ExtractIngest


def stream_treat_extracts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    close: bool = False,
) -> DataFrame:
    """Apply all sealed treatment extracts, including deletes, and return the staging table."""
    return _run_ingest(["rt_treat"], spark, input_dir, warehouse_dir, close)["rt_treat"]


def stream_referral_extracts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    close: bool = False,
) -> DataFrame:
    """Load new radiotherapy referrals from all sealed extracts and return the staging table."""
    return _run_ingest(["rt_referral"], spark, input_dir, warehouse_dir, close)[
        "rt_referral"
    ]


def stream_keyed_feeds(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    close: bool = False,
) -> DataFrame:
    """Ingest all seven keyed feeds in one stream and return the extract log."""
    tables = _run_ingest(KEYED_FEEDS, spark, input_dir, warehouse_dir, close)
    log_df = tables.stored_or(
        EXTRACT_LOG, lambda: create_local_dataframe(spark, [], LOG_SCHEMA)
    )
    return log_df.select("feed", "extracted_at", "records", "accepted", "staged_rows")


def stream_clinic_workbooks(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each new workbook exactly once and return the clinic staging table."""
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = inputs.stream("clinic_workbooks")
    clinics.start_workbook_stream(files_df, inputs, warehouse).awaitTermination()
    return inputs.over(warehouse.snapshot())[CLINIC]


def stream_clinic_attendance(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each clinic appointment's latest outcome, resolving duplicates and corrections."""
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    clinics.follow_attendance(inputs.stream(CLINIC), warehouse).awaitTermination()
    schema_spec = """pas_number nhs_number appointment_date:time appointment_attended
        appointment_attendance_status load_timestamp:time versions:long"""
    return _read_live_table(warehouse, clinics.ATTENDANCE, parse_schema(schema_spec))


def stream_machine_capacity(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process new diary slots and return capacity and utilisation per machine-day."""
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    machines.follow_capacity(
        inputs.stream("machine_appointments"), warehouse
    ).awaitTermination()
    empty_slots_df = create_local_dataframe(spark, [], STAGING["machine_appointments"])
    tables = inputs.over(warehouse.snapshot())
    return tables.stored_or(
        machines.CAPACITY, lambda: daily_capacity(diary_entries(empty_slots_df))
    )


def stream_treatment_courses(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process new machine slots and return each patient's courses of treatment."""
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    machines.follow_courses(
        inputs.stream("machine_appointments"), warehouse
    ).awaitTermination()
    schema_spec = (
        "r_number course_start:time course_end:time slots:long treatment_days:long"
    )
    return _read_live_table(warehouse, machines.COURSES, parse_schema(schema_spec))


def stream_referral_to_treatment(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the referral and treatment streams and return compliance with the 31-day standard."""
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    referrals_df = inputs.stream("rt_referral")
    treatments_df = inputs.stream("rt_treat")
    treatment_watch.follow_waits(
        referrals_df, treatments_df, warehouse
    ).awaitTermination()
    schema_spec = """r_number rt_referral_date:time treated_at:time days_to_treatment:int
        within_31_days:boolean"""
    return _read_live_table(warehouse, treatment_watch.WAITS, parse_schema(schema_spec))


def _run_ingest(
    feeds: Sequence[str],
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    close: bool,
) -> Tables:
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ingest = ExtractIngest(inputs, warehouse, feeds)
    ingest.follow(inputs.stream("extract_files")).awaitTermination()
    if close or warehouse_dir is None:
        ingest.close_delivery()
    return inputs.over(warehouse.snapshot())


def _read_live_table(warehouse: Warehouse, table: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of a sink table, or an empty DataFrame if it does not exist yet."""
    snapshot = warehouse.snapshot()
    if table not in snapshot:
        return create_local_dataframe(warehouse.spark, [], schema)
    return snapshot.read(table).select(*schema.names)
