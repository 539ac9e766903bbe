"""Naive row-by-row reference implementations of the loads, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta

from carelane.clock import DEFAULT_CLOCK
from carelane.sources.layouts import ACTIVITY_ID, LAYOUTS, WORKBOOK_LAYOUT

EVENT_TIMES = {
    "rt_booking": "booking_due_date",
    "rt_ecad": "ecad",
    "rt_treat": "first_treat_date",
    "machine_appointments": "appt_start",
}
OVERWRITE_COLUMNS = {
    "rt_booking": "booking_due_date booking_status oncologist".split(),
    "rt_ecad": "ecad oncologist appointment_status".split(),
    "rt_ct": "ct_date appointment_status resource_name oncologist".split(),
    "rt_treat": (
        "first_treat_date appointment_status resource_name oncologist activity_note".split()
    ),
    "machine_appointments": "appt_start appt_end activity_name machine appointment_status".split(),
    "oncology_intake": LAYOUTS["oncology_intake"].columns,
}
_NULL_MARKERS = (
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a"
    "|nan|null"
).split("|")


@dataclass
class File:
    feed: str
    path: str
    size: int
    header: list[str]
    raw: list[dict]

    @property
    def records(self) -> list[dict]:
        columns = LAYOUTS[self.feed].columns
        return [
            {name: parse_value(self.feed, name, row.get(name)) for name in columns}
            for row in self.raw
        ]


def is_missing(text: str | None) -> bool:
    return text is None or text in _NULL_MARKERS


def clean_id(text: str | None) -> str | None:
    return None if is_missing(text) or text.strip() in ("", "None") else text.strip()


def parse_value(feed: str, column: str, text: str | None):
    if is_missing(text):
        return None
    if column == "source_id":
        return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text) else None
    if column not in LAYOUTS[feed].time_columns:
        return text
    day_first = feed == "oncology_clinic"
    date_pattern = r"\d\d?/\d\d?/\d{4}" if day_first else r"\d{4}-\d\d-\d\d"
    time_pattern = "" if feed == "oncology_intake" else r"( \d\d(:\d\d){1,2})?"
    if not re.fullmatch(date_pattern + time_pattern, text):
        return None
    parts = [int(part) for part in re.findall(r"\d+", text)]
    try:
        return datetime(*(parts[2::-1] if day_first else parts[:3]), *parts[3:])
    except ValueError:
        return None


def extracts(files: list[dict], feed: str) -> dict[datetime, list[File]]:
    """Parse the feed's files and group them by extraction time, oldest first, in path order."""
    layout, files_by_time = LAYOUTS[feed], {}
    separator = re.compile(f"[{layout.separators}]")
    for file in sorted(files, key=lambda file: (file["extracted_at"], file["path"])):
        name = file["path"].rpartition("/")[2]
        if (
            file["feed"] == feed
            and name.startswith(layout.prefix)
            and name.endswith(".csv")
        ):
            text = io.StringIO(file["content"].decode("utf-8-sig"), newline="")
            raw_header, *rows = [row for row in csv.reader(text) if row] or [[]]
            normalized = [
                separator.sub("_", column.strip().lower()) for column in raw_header
            ]
            header = [layout.renames.get(column, column) for column in normalized]
            raw = [dict(zip(header, row)) for row in rows]
            parsed = File(feed, file["path"], len(file["content"]), header, raw)
            files_by_time.setdefault(file["extracted_at"], []).append(parsed)
    return files_by_time


def get_latest_extract(files: list[dict], feed: str) -> list[File]:
    return list(extracts(files, feed).values())[-1]


def has_required_columns(extract: list[File]) -> bool:
    return all(set(LAYOUTS[file.feed].required) <= set(file.header) for file in extract)


def all_records(extract: list[File]) -> list[dict]:
    records = []
    for file in extract:
        for record in file.records:
            if file.feed == "oncology_intake" and "source_id" not in file.header:
                record["source_id"] = len(records)
            records.append(record)
    return records


def deduplicate_by_id(extract: list[File]) -> dict | None:
    """Return one record per id, keyed by id, or None if the extract is rejected."""
    feed = extract[0].feed
    records = all_records(extract)
    if not has_required_columns(extract):
        return None
    if feed not in EVENT_TIMES:
        records_by_id = {record[LAYOUTS[feed].columns[0]]: record for record in records}
        return (
            None
            if None in records_by_id or len(records_by_id) < len(records)
            else records_by_id
        )
    records_by_id = {}
    for record in sorted(
        records, key=lambda record: record[EVENT_TIMES[feed]] or datetime.max
    ):
        if feed == "rt_ecad":
            record["appointment_status"] = (
                (record["appointment_status"] or "").strip().upper()
            )
        if key := clean_id(record[ACTIVITY_ID]):
            records_by_id[key] = record | {ACTIVITY_ID: key}
    return records_by_id


def load(staged: list[dict], extract: list[File], today: datetime) -> list[dict] | None:
    """Return the staging table after loading the extract, or None if the extract is rejected."""
    feed = extract[0].feed
    if not has_required_columns(extract):
        return None
    if feed == "rt_referral":
        return _add_referrals(staged, all_records(extract))
    if feed == "oncology_clinic":
        audit = {"record_source": None, "load_timestamp": DEFAULT_CLOCK.run_time}
        return staged + [
            with_stripped_ids(record) | audit for record in all_records(extract)
        ]
    incoming = deduplicate_by_id(extract)
    if incoming is None:
        return None
    table = {row[LAYOUTS[feed].columns[0]]: row for row in staged}
    for key, record in incoming.items():
        table[key] = table.get(key, record) | {
            name: record[name] for name in OVERWRITE_COLUMNS[feed]
        }
    return [
        row
        for key, row in table.items()
        if key in incoming
        or not incoming
        or not _is_expected_in_extract(feed, row, today)
    ]


def with_stripped_ids(record: dict) -> dict:
    id_columns = ("pas_number", "nhs_number")
    return record | {name: record[name].strip() for name in id_columns if record[name]}


def workbook_records(file: dict) -> list[dict]:
    """Parse clinic records from workbook XML using regexes; supports simple workbooks only."""
    content = io.BytesIO(file["content"])
    if not file["path"].endswith(".xlsx") or not zipfile.is_zipfile(content):
        return []
    archive = zipfile.ZipFile(content)
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_ids = dict(re.findall(r'name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]))
    targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    sheets = {"New Bookings": "Booking", "Appointments": "Appointment"}
    if not sheets.keys() <= rel_ids.keys():
        return []
    return [
        with_stripped_ids(record) | {"record_source": source}
        for sheet, source in sheets.items()
        for record in _sheet_records(
            parts[f"xl/{targets[rel_ids[sheet]]}"], shared_strings
        )
    ]


def get_latest_workbook_rows(files: list[dict]) -> list[dict]:
    latest = max(
        file["extracted_at"] for file in files if file["path"].endswith(".xlsx")
    )
    return [
        record | {"load_timestamp": DEFAULT_CLOCK.run_time}
        for file in files
        if file["extracted_at"] == latest
        for record in workbook_records(file)
    ]


def _sheet_records(sheet_xml: str, shared_strings: list[str]) -> list[dict]:
    layout, columns, records = WORKBOOK_LAYOUT, {}, {}
    for letter, row, attrs, body in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', sheet_xml
    ):
        body = shared_strings[int(body[3:-4])] if 't="s"' in attrs else body
        text = html.unescape(re.sub("<.*?>", "", body))
        if row == "1":
            heading = re.sub("[ /]", "_", text.strip().lower())
            columns[letter] = layout.renames.get(heading, heading)
        elif columns[letter] in layout.columns:
            value = parse_value(layout.feed, columns[letter], text)
            if columns[letter] in layout.time_columns and "t=" not in attrs:
                value = datetime(1899, 12, 30) + timedelta(
                    seconds=int(float(text) * 86400 + 0.5)
                )
            records.setdefault(row, dict.fromkeys(layout.columns))[
                columns[letter]
            ] = value
    return list(records.values())


def _add_referrals(staged: list[dict], records: list[dict]) -> list[dict]:
    table = list(staged)
    seen_keys = {(row["nhs_number"], row["rt_referral_date"]) for row in staged}
    for record in records:
        key = record["nhs_number"], record["rt_referral_date"]
        if None in key or key not in seen_keys:
            seen_keys.add(key)
            table.append(record)
    return table


def _is_expected_in_extract(feed: str, row: dict, today: datetime) -> bool:
    if feed == "rt_ecad" and row["ecad"]:
        return row["ecad"] >= today - timedelta(90)
    if feed == "rt_treat" and row["first_treat_date"]:
        return today - timedelta(1) <= row["first_treat_date"] <= today + timedelta(90)
    return False
