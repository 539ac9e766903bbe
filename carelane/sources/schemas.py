"""Input table schemas, declared explicitly to avoid schema inference on each read."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "": StringType(),
    "time": TimestampNTZType(),
    "int": IntegerType(),
    "long": LongType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
}


def parse_schema(schema_spec: str) -> StructType:
    """Parse ``name`` or ``name:type`` tokens into a nullable schema. Types default to string."""
    field_specs = (token.partition(":") for token in schema_spec.split())
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in field_specs]
    )


STAGING = {
    "rt_referral": parse_schema(
        "r_number nhs_number rt_referral_date:time oncologist activity_name diagnosis_icd10"
    ),
    "rt_booking": parse_schema(
        """activity_instance_id r_number nhs_number booking_due_date:time oncologist booking_status
        pas_number booked_by activity_name diagnosis_icd10 booking_completed_date:time"""
    ),
    "rt_ecad": parse_schema(
        """activity_instance_id r_number ecad:time oncologist nhs_number pas_number diagnosis_icd10
        appointment_status"""
    ),
    "rt_ct": parse_schema(
        """activity_instance_id r_number ct_date:time appointment_status oncologist activity_name
        resource_name nhs_number pas_number"""
    ),
    "rt_treat": parse_schema(
        """activity_instance_id r_number first_treat_date:time appointment_status oncologist
        treat_activity_name resource_name nhs_number pas_number activity_note"""
    ),
    "machine_appointments": parse_schema(
        """activity_instance_id machine appt_start:time appt_end:time activity_name r_number
        appointment_status"""
    ),
    "oncology_intake": parse_schema(
        """source_id:long nhs_number r_number patient_name speciality_referred oncologist
        referral_source date_referred:time date_received:time date_triaged:time clinic_date:time
        delay_reason created:time modified:time clinic_type no_opa"""
    ),
    "oncology_clinic": parse_schema(
        """pas_number nhs_number surname booking_date:time appointment_date:time ref_consultant
        ref_to_national_code ref_to_local_code consultant clinic_code appointment_attended
        appointment_attendance_status record_source load_timestamp:time"""
    ),
}

INPUTS = {
    **STAGING,
    "icd_ranges": parse_schema(
        "tumour_group code_start code_end include_flag:int priority:int"
    ),
    "extract_files": parse_schema("path feed extracted_at:time content:binary"),
    "clinic_workbooks": parse_schema("path extracted_at:time content:binary"),
}
