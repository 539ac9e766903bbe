"""Data quality audits of raw extracts: inventory, header drift, invalid values and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.functions.rules import classify
from carelane.functions.text import marker_to_null, clean_id
from carelane.functions.times import TimeFormat, parse_time
from carelane.ingest.extracts import summarise_extracts
from carelane.ingest.rules import ACTIVITY_FEEDS, ALL_FEEDS
from carelane.operators.ranking import count_by_key, top_n_per_key
from carelane.sources.csv_files import (
    FILE_ORDER,
    filter_feed_files,
    field_index,
    field_indexes,
    column_names_for_feed,
    prepare_files,
    extract_fields,
    with_header,
)
from carelane.sources.layouts import ACTIVITY_ID, LAYOUTS

EXTRACT_KEY = ["feed", "extracted_at"]


def build_catalogue(files: DataFrame) -> DataFrame:
    """List each extract's size, and whether it has all required columns and is its feed's latest."""
    required_cols = column_names_for_feed(ALL_FEEDS, lambda layout: layout.required)
    latest_extracted_at = F.max("extracted_at").over(Window.partitionBy("feed"))
    return summarise_extracts(filter_feed_files(files, ALL_FEEDS), ALL_FEEDS).select(
        *EXTRACT_KEY,
        "files",
        "total_bytes",
        "records",
        (~F.arrays_overlap("absent_columns", required_cols)).alias("is_complete"),
        (F.col("extracted_at") == latest_extracted_at).alias("is_newest"),
    )


def find_header_drift(files: DataFrame) -> DataFrame:
    """Return each extract's missing and unexpected columns, with the number of files affected."""
    headers = with_header(filter_feed_files(files, ALL_FEEDS), ALL_FEEDS).withColumns(
        {
            "expected": column_names_for_feed(ALL_FEEDS, lambda layout: layout.columns),
            "required": column_names_for_feed(
                ALL_FEEDS, lambda layout: layout.required
            ),
        }
    )
    drifted_cols = F.concat(
        F.array_except("expected", "header"), F.array_except("header", "expected")
    )
    drift_rules = {
        "unknown": "array_contains(header, column_name)",
        "missing required": "array_contains(required, column_name)",
    }
    return (
        headers.withColumn("column_name", F.explode(drifted_cols))
        .groupBy(
            *EXTRACT_KEY,
            "column_name",
            classify(drift_rules, "missing optional").alias("finding"),
        )
        .agg(F.expr("count(*) as files"))
    )


def find_invalid_values(files: DataFrame) -> DataFrame:
    """Return each invalid ID and unparseable timestamp with its file, record and raw value."""
    cols_to_validate = column_names_for_feed(
        ALL_FEEDS,
        lambda layout: [
            name
            for name in layout.columns
            if name == ACTIVITY_ID or name in layout.time_columns
        ],
    )
    indexed_files = (
        prepare_files(filter_feed_files(files, ALL_FEEDS), ALL_FEEDS)
        .withColumn("names", F.array_intersect(cols_to_validate, "header"))
        .withColumn("indexes", F.transform("names", field_index))
    )
    fields = extract_fields(
        indexed_files, lambda text: F.coalesce(text, F.lit(""))
    ).selectExpr(
        *FILE_ORDER,
        "feed",
        "inline(arrays_zip(names, values)) as (column_name, raw_value)",
    )
    is_id = F.col("column_name") == ACTIVITY_ID
    is_invalid = F.when(F.isnull(marker_to_null("raw_value")), is_id)
    is_invalid = is_invalid.when(is_id, F.isnull(clean_id("raw_value")))
    for time_format in TimeFormat:
        feeds = [
            feed for feed, layout in LAYOUTS.items() if layout.times is time_format
        ]
        is_invalid = is_invalid.when(
            F.col("feed").isin(feeds), F.isnull(parse_time("raw_value", time_format))
        )
    reason = classify({"bad key": is_id}, "bad time").alias("reason")
    return fields.filter(is_invalid).select(
        *FILE_ORDER, "column_name", "feed", reason, "raw_value"
    )


def find_top_keys(files: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent activity IDs in each extract, before deduplication."""
    prepared_files = prepare_files(
        filter_feed_files(files, ACTIVITY_FEEDS), ACTIVITY_FEEDS
    )
    indexed_files = prepared_files.withColumn("indexes", field_indexes([ACTIVITY_ID]))
    records = extract_fields(indexed_files, lambda text: clean_id(marker_to_null(text)))
    ids = records.withColumn(ACTIVITY_ID, F.expr("values[0]"))
    id_counts = count_by_key(
        ids.filter(F.isnotnull(ACTIVITY_ID)), [*EXTRACT_KEY, ACTIVITY_ID]
    )
    ranked_df = top_n_per_key(
        id_counts, EXTRACT_KEY, [F.desc("records"), ACTIVITY_ID], top_n, "position"
    )
    return ranked_df.select(*EXTRACT_KEY, "position", ACTIVITY_ID, "records")
