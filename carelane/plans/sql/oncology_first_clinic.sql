-- uses: int_oncology_referrals
SELECT r_number, patient.nhs_number, date_referred AS referral_date, date_received,
    booking_date AS first_booking_date, appointment_date AS first_clinic_date,
    appointment_attendance_status, ref_to_local_code AS clinic_speciality,
    coalesce(date_diff('day', date_referred, date_received), 0)::int AS days_referral_to_received,
    greatest(0, date_diff('day', ifnull(date_received, date_referred), booking_date))::int
        AS days_received_to_triage,
    date_diff('day', booking_date, appointment_date)::int AS days_triage_to_clinic,
    date_diff('day', date_referred, appointment_date)::int AS days_to_clinic,
    ifnull(days_to_clinic, date_diff('day', date_referred, timestamp '2025-06-27'))::int
        AS current_wait_days
FROM int_oncology_referrals patient
LEFT JOIN oncology_clinic visit ON booking_date >= date_referred
    AND translate(visit.nhs_number, ' ', '') = translate(patient.nhs_number, ' ', '')
WHERE date_referred IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY r_number
    ORDER BY booking_date, appointment_date, record_source, load_timestamp DESC,
        appointment_attendance_status, ref_to_local_code)
