"""Synthetic tables and files with many ties, nulls, duplicates, boundary values and hot keys."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

from carelane.sources.layouts import LAYOUTS
from carelane.sources.schemas import STAGING
from tests.helpers import make_csv_file, day

_ROW_COUNTS = {
    "machine_appointments": 3000,
    "rt_treat": 900,
    "oncology_clinic": 700,
    "rt_booking": 150,
}

_UNKNOWN_NHS_NUMBER = "0000000000"
_STATUSES = [
    *("Completed", "Completed", "COMPLETED", " Completed", "Manually Completed"),
    *("Partially Completed", "Open", "Open", "Reopened", "In Progress"),
    *("Cancelled", "CANCELLED", "Completed, then cancelled", ""),
]
_CHOICES = {
    "appointment_status": _STATUSES,
    "booking_status": _STATUSES,
    "activity_name": [
        *(
            f"Bookings {category}"
            for category in ("CAT1", "CAT2", "CAT3", "CAT3+", "CAT4", "cat1")
        ),
        "Referral",
    ],
    "diagnosis_icd10": ["C50.9", "c.61", "C63", " C50", "D05", "Z", "", "é1", "C34.1"],
    "record_source": ["Booking", "Appointment", "appointment"],
    "referral_source": ["GP", "GP", "GP", "SRH", "IOW", "iow"],
    "clinic_type": ["Clinical", "CLIN", " Clinical", "Medical"],
    "no_opa": [None] * 12 + ["", "  ", "\t", "Duplicate", " Duplicate "],
    "machine": ["A", "A", "B", "C"],
}
_ICD_RANGES = [
    ("Breast", "C50", "C509", 1, 2),
    ("Male", "C60", "C63", 1, 3),
    ("Kidney", "C63", "C68", 1, 3),
    (None, "C30", "C39", 1, 1),
    ("Wide", "A", "D1", 1, None),
    ("Accented", "z", "ü", 1, 1),
    ("Retired", "C00", "C99", 0, 0),
    ("Backwards", "Z9", "A", 1, 0),
    ("Endless", "A", None, 1, 0),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all staging tables and the ICD ranges; about a third of rows share an id."""
    rng = random.Random(seed)
    tables = {}
    for table, schema in STAGING.items():
        rows = [_random_row(rng, table) for _ in range(_ROW_COUNTS.get(table, 350))]
        rows += [dict(row) for row in rng.choices(rows[:5], k=40)]
        for index, row in enumerate(rows):
            keys = {"activity_instance_id": str(index), "source_id": index}
            row.update(
                {name: value for name, value in keys.items() if name in schema.names}
            )
        tables[table] = rows
    icd_columns = ("tumour_group", "code_start", "code_end", "include_flag", "priority")
    return tables | {
        "icd_ranges": [dict(zip(icd_columns, row)) for row in _ICD_RANGES * 2]
    }


def generate_edge_case_files(seed: int) -> list[dict]:
    """Generate four days of extracts from two centres; only day two may lack required columns."""
    rng = random.Random(seed)
    files = []
    for feed, layout in LAYOUTS.items():
        for days_ago, centre in product(range(4), range(2)):
            is_faulty = (days_ago, centre) == (2, 0)
            optional = [
                name for name in layout.columns[1:] if name not in layout.required
            ]
            omitted_column = rng.choice(
                layout.columns if is_faulty else [*optional, None]
            )
            header = [
                name for name in [*layout.columns, "page"] if name != omitted_column
            ]
            rng.shuffle(header)
            ids = rng.sample(range(centre, 500, 2), 60)
            records = [
                _random_row(rng, feed) | _random_key(rng, feed, record_id)
                for record_id in ids
            ]
            rows = [
                [_format_value(rng, feed, record.get(name)) for name in header]
                for record in records
            ]
            raw_header = [f" {name.upper().replace('_', ' ')}" for name in header]
            name = f"{layout.prefix}{days_ago}{centre}.csv"
            files.append(
                make_csv_file(feed, name, day(-days_ago, 5), [raw_header, *rows])
            )
    return files


def _random_key(rng: random.Random, feed: str, record_id: int) -> dict:
    if feed in ("rt_ct", "oncology_intake"):
        return {"activity_instance_id": record_id, "source_id": record_id}
    id_variants = [
        record_id,
        record_id,
        record_id % 9,
        f" {record_id % 9}\t",
        " None",
        "",
    ]
    return {"activity_instance_id": rng.choice(id_variants)}


def _format_value(rng: random.Random, feed: str, value):
    if value is None:
        return rng.choice(["", "NULL", "n/a"])
    if not isinstance(value, datetime):
        return value
    date_format = "%d/%m/%Y" if feed == "oncology_clinic" else "%Y-%m-%d"
    return value.strftime(
        rng.choice(
            [
                date_format,
                f"{date_format} %H:%M",
                f"{date_format} %H:%M:%S",
                f"{date_format} ",
            ]
        )
    )


def _random_row(rng: random.Random, table: str) -> dict:
    patient = rng.randrange(120)
    id_choices = {
        "r_number": [f"R{patient}"] * 2 + ["ZZZZ1"],
        "nhs_number": [f"9{patient}"] * 5
        + [f"9 {patient}", f"9{patient + 1}"]
        + [_UNKNOWN_NHS_NUMBER] * 3,
        "pas_number": [f"0{patient}"] * 9 + [" "],
    }
    row = {}
    for field in STAGING[table]:
        if field.dataType.typeName() == "timestamp_ntz":
            row[field.name] = _random_timestamp(rng)
        else:
            row[field.name] = rng.choice(
                (_CHOICES | id_choices).get(field.name, ["a", "B", "é", "b "])
            )
    if table == "machine_appointments":
        row |= _random_slot(rng)
    if table == "oncology_clinic":
        row["appointment_date"] = row["booking_date"] + timedelta(
            rng.choice([-2, 9, 83, 84, 85])
        )
    return {name: None if rng.random() < 0.07 else value for name, value in row.items()}


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, -1, -7, -14, -30, -31, -32, -62, -63, -89, 30])
    timestamp = day(days - rng.choice([0, 0, 7, 31]), rng.choice([0, 0, 1.5, 9]))
    return timestamp + timedelta(microseconds=rng.choice([0, 0, 0, 10]))


def _random_slot(rng: random.Random) -> dict:
    start = day(
        rng.choice([-40, -9, -8, -2, -1, 0, 3, 30, 31]), 7 + rng.randrange(48) / 4
    )
    duration = timedelta(minutes=rng.choice([-15, 0, 10.5, 15, 15, 30]))
    is_closure = start.hour >= 15 and rng.random() < 0.2 or rng.random() < 0.005
    name = "Machine CLOSED" if is_closure else "Treatment"
    return {"appt_start": start, "appt_end": start + duration, "activity_name": name}
