"""File name patterns, header mappings and timestamp formats for each feed."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from carelane.functions.text import strip
from carelane.functions.times import TimeFormat
from carelane.sources.schemas import STAGING

ACTIVITY_ID = "activity_instance_id"

# Staging columns populated at load time and absent from the source files.
_AUDIT_COLUMNS = ("record_source", "load_timestamp")


@dataclass(frozen=True)
class Layout:
    """Source file format for the staging table ``feed``.

    ``separators`` are the header characters replaced with ``_`` before ``renames`` is applied.
    """

    feed: str
    prefix: str
    renames: Mapping[str, str]
    required: tuple[str, ...] = ()
    separators: str = " -"
    times: TimeFormat = TimeFormat.ISO

    @property
    def columns(self) -> list[str]:
        """The staging columns expected in a source file."""
        return [name for name in STAGING[self.feed].names if name not in _AUDIT_COLUMNS]

    @property
    def time_columns(self) -> list[str]:
        """The timestamp columns among `columns`."""
        schema = STAGING[self.feed]
        return [
            name for name in self.columns if schema[name].dataType == TimestampNTZType()
        ]

    @property
    def file_pattern(self) -> str:
        """A regular expression matching the paths of the feed's CSV files."""
        return rf"(?:\A|/){re.escape(self.prefix)}[^/]*\.csv\z"

    def staging_names(self, header: Column) -> Column:
        """Map an array of raw header names to staging column names."""
        pairs = ";".join(f"{old}={new}" for old, new in self.renames.items())
        rename_map = F.str_to_map(F.lit(pairs), F.lit(";"), F.lit("="))

        def to_staging_name(raw_name: Column) -> Column:
            cleaned = F.lower(strip(F.regexp_replace(raw_name, r"\uFEFF", "")))
            name = F.translate(cleaned, self.separators, "_" * len(self.separators))
            return F.coalesce(F.try_element_at(rename_map, name), name)

        return F.transform(header, to_staging_name)


# Mappings from source report headers to staging column names.
_RT_HEADER_RENAMES = {
    "ctractivityinstanceser": ACTIVITY_ID,
    "nhsnumber": "nhs_number",
    "pasnumber": "pas_number",
    "primaryoncologist": "oncologist",
}
_CLINIC_HEADER_RENAMES = {
    "ref_consultant_full_name": "ref_consultant",
    "ref_to_national_specialty_code_&_name": "ref_to_national_code",
    "ref_to_local_specialty_code_&_name": "ref_to_local_code",
    "consultant_full_name": "consultant",
    "appointment_attended_indicator": "appointment_attended",
    "appointment_attendance_status_desc": "appointment_attendance_status",
}
_CSV_LAYOUTS = (
    Layout(
        feed="rt_referral",
        prefix="RT_Referral",
        renames={
            **_RT_HEADER_RENAMES,
            "patientid": "r_number",
            "dateregistered": "rt_referral_date",
            "activityname": "activity_name",
            "diagnosisicd10": "diagnosis_icd10",
        },
        required=("rt_referral_date",),
    ),
    Layout(
        feed="rt_booking",
        prefix="RT_Booking",
        renames={
            **_RT_HEADER_RENAMES,
            "patientid": "r_number",
            "bookingsdue": "booking_due_date",
            "appointmentstatus": "booking_status",
            "bookedby": "booked_by",
            "activityname": "activity_name",
            "activityenddatetime": "booking_completed_date",
        },
        required=(ACTIVITY_ID, "booking_due_date", "booking_completed_date"),
    ),
    Layout(
        feed="rt_ecad",
        prefix="RT_ECAD",
        renames={
            **_RT_HEADER_RENAMES,
            "patientid": "r_number",
            "appointmentstatus": "appointment_status",
        },
        required=(ACTIVITY_ID, "ecad", "appointment_status"),
    ),
    Layout(
        feed="rt_ct",
        prefix="RT_CT",
        renames={
            **_RT_HEADER_RENAMES,
            "appointmentstatus": "appointment_status",
            "activityname": "activity_name",
            "resourcename": "resource_name",
        },
        required=tuple(STAGING["rt_ct"].names),
    ),
    Layout(
        feed="rt_treat",
        prefix="RT_Treat",
        renames={
            **_RT_HEADER_RENAMES,
            "appointmentstatus": "appointment_status",
            "activityname": "treat_activity_name",
            "resourcename": "resource_name",
            "activitynote": "activity_note",
        },
        required=tuple(STAGING["rt_treat"].names),
    ),
    Layout(
        feed="machine_appointments",
        prefix="",
        renames={
            "ctractivityinstanceser": ACTIVITY_ID,
            "resourcename": "machine",
            "appointmentdatetime": "appt_start",
            "scheduledendtime": "appt_end",
            "activityname": "activity_name",
            "patientid": "r_number",
            "appointmentstatus": "appointment_status",
        },
        required=(ACTIVITY_ID, "machine", "appt_start", "appt_end"),
        separators=" ",
    ),
    Layout(
        feed="oncology_intake",
        prefix="oncology_intake",
        renames={
            "id": "source_id",
            "name": "patient_name",
            "tumour_site": "speciality_referred",
            "date_recieved": "date_received",
            "new_clinic_date": "clinic_date",
            "clin_/_med": "clinic_type",
        },
        times=TimeFormat.ISO_DATE,
    ),
    Layout(
        feed="oncology_clinic",
        prefix="Onc_Clinic",
        renames={
            **_CLINIC_HEADER_RENAMES,
            "patient_identifier_(dist_no)": "pas_number",
        },
        required=("pas_number", "nhs_number"),
        separators=" ",
        times=TimeFormat.DAY_FIRST,
    ),
)

LAYOUTS = {layout.feed: layout for layout in _CSV_LAYOUTS}

WORKBOOK_LAYOUT = Layout(
    feed="oncology_clinic",
    prefix="",
    renames={**_CLINIC_HEADER_RENAMES, "pas_no": "pas_number"},
    separators=" /",
    times=TimeFormat.DAY_FIRST,
)
