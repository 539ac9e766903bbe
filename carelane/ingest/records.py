"""Cleaning and key assignment that prepare a feed's records for loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import classify
from carelane.functions.text import strip, clean_id
from carelane.ingest.rules import MERGE_RULES
from carelane.operators.prefix_sums import with_exclusive_prefix_sum
from carelane.sources.csv_files import content_lines, read_records, record_count


def clean_records(files_df: DataFrame, feed: str) -> DataFrame:
    """Read all records and apply feed-specific cleaning, which sets invalid ids to null."""
    records_df = read_records(files_df, feed)
    if feed == "oncology_clinic":
        return records_df.withColumns(
            {column: strip(column) for column in ("pas_number", "nhs_number")}
        )
    if feed == "rt_ecad":
        status = F.upper(strip("coalesce(appointment_status, '')"))
        records_df = records_df.withColumn("appointment_status", status)
    rule = MERGE_RULES.get(feed)
    if rule and not rule.strict_ids:
        return records_df.withColumn(rule.key, clean_id(rule.key))
    return records_df


def keyed_intake_records(files_df: DataFrame) -> DataFrame:
    """Read referral list records, keyed by position in the extract when a file has no ids.

    ``key_origin`` indicates whether ``source_id`` is the id from the file or the record's position.
    """
    counts_df = files_df.select(
        "extracted_at", "path", record_count(content_lines()).alias("records")
    )
    offsets_df = with_exclusive_prefix_sum(
        counts_df, group="extracted_at", order="path", amount="records", name="offset"
    )
    records_df = read_records(
        files_df.join(offsets_df.select("path", "offset"), "path"), "oncology_intake"
    )
    has_id = "array_contains(header, 'source_id')"
    return records_df.withColumns(
        {
            "key_origin": classify({"id": has_id}, "position"),
            "source_id": F.expr(f"if({has_id}, source_id, offset + record_no - 1)"),
        }
    )
