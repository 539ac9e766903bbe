"""Helpers for building test inputs and comparing results. All patients and files are synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, time, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from carelane import plain_sql
from carelane.clock import DEFAULT_CLOCK
from carelane.operators.reshape import create_local_dataframe
from carelane.sources.layouts import LAYOUTS
from carelane.sources.schemas import INPUTS, parse_schema

TODAY = datetime.combine(DEFAULT_CLOCK.today, time.min)


def day(days: float, hours: float = 0) -> datetime:
    """Return a timestamp offset from the start of today."""
    return TODAY + timedelta(days=days, hours=hours)


def make_dataframe(spark, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, parse_schema(schema))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, sorted by ``repr``."""
    rows = sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns))), key=repr
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(rows: Iterable[Mapping]) -> Counter:
    """Convert rows to a multiset, rounding floats to ignore floating-point error."""
    return Counter(
        tuple(
            (name, round(value, 7) + 0.0 if isinstance(value, float) else value)
            for name, value in sorted(row.items())
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    actual_rows = to_multiset(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:2],
        list(expected_rows - actual_rows)[:2],
    ) == ([], [])


def read_table(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_part(folder: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet part file to an input table; missing columns are filled with nulls."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUTS[name]))
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write, then rename atomically, so that a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_draft")
    (table_dir / "_draft").rename(part_path)


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path; unspecified tables are empty."""
    for name in INPUTS:
        write_part(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in INPUTS:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def by_plain_sql(folder: str, name: str) -> list[dict]:
    return run_sql(folder, plain_sql.statement(name))


def make_csv_file(
    feed: str, name: str, extracted_at: datetime, content: str | Sequence[Sequence]
) -> dict:
    """Build an ``extract_files`` row from raw text or from a header and data rows."""
    if not isinstance(content, str):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(content)
        content = buffer.getvalue()
    path = f"{feed}/{name}"
    return {
        "path": path,
        "feed": feed,
        "extracted_at": extracted_at,
        "content": content.encode(),
    }


def make_feed_file(
    feed: str, extracted_at: datetime, content: str | Sequence[Mapping], centre=0
) -> dict:
    """Build a centre's file with a valid name, from raw text or from records plus a full header."""
    layout = LAYOUTS[feed]
    if not isinstance(content, str):
        content = [
            layout.columns,
            *([*map(record.get, layout.columns)] for record in content),
        ]
    name = f"{layout.prefix or 'Diary'}_{extracted_at:%F_%H%M}_{centre}.csv"
    return make_csv_file(feed, name, extracted_at, content)


def make_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Render rows as worksheet XML with inline strings and numbers, omitting null cells."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook_file(
    name: str,
    extracted_at: datetime,
    sheets: Mapping[str, str],
    shared_strings: str = "",
) -> dict:
    """Build a ``clinic_workbooks`` row from the XML rows of each sheet."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet_tags = "".join(
        f'<sheet name="{title}" r:id="s{n}"/>' for n, title in enumerate(sheets)
    )
    rel_tags = "".join(
        f'<Relationship Id="s{n}" Target="/xl/s{n}.xml"/>' for n in range(len(sheets))
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        workbook_xml = f'<workbook {xmlns} xmlns:r="urn:links"><sheets>{sheet_tags}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rel_tags}</Relationships>"
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml", f"<sst {xmlns}>{shared_strings}</sst>"
            )
        for n, rows in enumerate(sheets.values()):
            sheet_xml = f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
            archive.writestr(f"xl/s{n}.xml", sheet_xml)
    path = f"oncology_clinic/{name}"
    return {"path": path, "extracted_at": extracted_at, "content": content.getvalue()}
