SELECT pas_number, nhs_number, appointment_date, appointment_attended, appointment_attendance_status,
    load_timestamp, count(*) OVER visit AS versions
FROM oncology_clinic
WHERE record_source = 'Appointment'
WINDOW visit AS (PARTITION BY pas_number, nhs_number, appointment_date)
QUALIFY 1 = row_number() OVER (
    visit ORDER BY load_timestamp DESC, appointment_attended, appointment_attendance_status)
