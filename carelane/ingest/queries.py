"""Query entry points that run the loads and audits over a folder of input tables.

Each load writes its staging table to a scratch warehouse and reads it back. To persist the
result, use `carelane.jobs.refresh` or `carelane.ingest.loads` with your own warehouse.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.clock import DEFAULT_CLOCK, RunClock
from carelane.ingest import file_audits, history, load_audits, loads
from carelane.ingest.extracts import filter_extract_files, list_extracts
from carelane.ingest.records import keyed_intake_records
from carelane.sources.csv_files import FILE_ORDER, filter_feed_files, read_records
from carelane.sources.layouts import LAYOUTS
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Warehouse

_INTAKE = "oncology_intake"
_YESTERDAY = DEFAULT_CLOCK.today - timedelta(days=1)


def load_rt_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new radiotherapy referrals from the latest extract; existing rows never change."""
    return _load("rt_referral", spark, folder)


def load_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest booking tasks, updating only due date, status and oncologist on a match."""
    return _load("rt_booking", spark, folder)


def load_ecad(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert earliest appropriate dates and delete recent ones missing from the latest extract."""
    return _load("rt_ecad", spark, folder, clock)


def load_ct(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest planning scans, unless the extract has a null or duplicate id."""
    return _load("rt_ct", spark, folder)


def load_treat(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert treatment appointments and delete upcoming ones missing from the latest extract."""
    return _load("rt_treat", spark, folder, clock)


def load_machine_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest treatment machine appointments."""
    return _load("machine_appointments", spark, folder)


def load_oncology_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest export of the oncology referral list, replacing matched rows."""
    return _load(_INTAKE, spark, folder)


def load_clinic_csv(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Append the latest CSV extract of clinic appointments (the format used before workbooks)."""
    return _load(loads.CLINIC, spark, folder, clock)


def load_clinic_workbook(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Append the bookings and appointments from the latest clinic workbooks."""
    warehouse = Warehouse(spark)
    with warehouse.change() as change:
        loads.load_newest_workbooks(change, Tables.open(spark, folder), clock)
    return warehouse.read(loads.CLINIC)


def extract_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """List every extract in the drop folders, with its size and whether a load would take it."""
    return file_audits.build_catalogue(_files(spark, folder))


def extract_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift between the extract file headers and the staging schemas."""
    return file_audits.find_header_drift(_files(spark, folder))


def extract_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the ids and timestamps that loads drop or set to null, with their locations."""
    invalid_values_df = file_audits.find_invalid_values(_files(spark, folder))
    return Warehouse(spark).replace("extract_quarantine", invalid_values_df)


def extract_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent activity ids in each extract."""
    return file_audits.find_top_keys(_files(spark, folder))


def load_audit_counts(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count the rows that today's keyed loads would read, insert, update and delete."""
    return load_audits.count_load_actions(Tables.open(spark, folder), clock)


def reconcile_preview(
    spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the staged appointments that the next loads would delete."""
    return load_audits.find_pending_deletions(Tables.open(spark, folder), clock)


def load_ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrections in the latest extracts that merges discard, such as a completion time."""
    return load_audits.find_ignored_corrections(Tables.open(spark, folder))


def treatment_reschedules(spark: SparkSession, folder: str) -> DataFrame:
    """Return treatment reschedules and removals from the extracts, as merges keep no history."""
    tables = Tables.open(spark, folder)
    return history.find_reschedules(tables["rt_treat"], tables["extract_files"])


def intake_export_for_day(
    spark: SparkSession, folder: str, day: date = _YESTERDAY
) -> DataFrame:
    """Read the latest referral list export whose file names contain the given date."""
    layout = LAYOUTS[_INTAKE]
    file_name = F.substring_index("path", "/", -1)
    candidates_df = _files(spark, folder).filter(
        file_name.startswith(f"{layout.prefix}_{day.isoformat()}")
    )
    exports = list_extracts(candidates_df, [_INTAKE])
    export_files_df = (
        filter_extract_files(candidates_df, exports[-1:])
        if exports
        else filter_feed_files(candidates_df, [_INTAKE])
    )
    return read_records(export_files_df, _INTAKE).select(*FILE_ORDER, *layout.columns)


def intake_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported referral's key: its id, or its position if the export has no ids."""
    records_df = keyed_intake_records(
        filter_feed_files(_files(spark, folder), [_INTAKE])
    )
    return records_df.select(
        *FILE_ORDER,
        "extracted_at",
        "key_origin",
        "source_id",
        "r_number",
        "date_referred",
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.open(spark, folder)["extract_files"]


def _load(
    feed: str, spark: SparkSession, folder: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    warehouse = Warehouse(spark)
    with warehouse.change() as change:
        loads.load_newest(change, Tables.open(spark, folder), feed, clock)
    return warehouse.read(feed)
