SELECT ref_to_local_code AS clinic_speciality,
    time_bucket(INTERVAL 1 month, appointment_date::date) AS clinic_month, count(*) AS appointments,
    count(*) FILTER (regexp_full_match(appointment_attended, '\s*[Yy]\s*')) AS attended,
    count(*) FILTER (regexp_full_match(appointment_attended, '\s*[Nn]\s*')) AS missed,
    missed / nullif(attended + missed, 0) AS missed_rate
FROM (
    SELECT DISTINCT ON (pas_number, nhs_number, appointment_date) *
    FROM oncology_clinic
    WHERE record_source = 'Appointment' AND appointment_date IS NOT NULL
    ORDER BY load_timestamp DESC, appointment_attended, ref_to_local_code)
GROUP BY 1, 2
