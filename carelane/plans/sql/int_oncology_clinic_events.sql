WITH firsts AS (
    SELECT pas_number, nhs_number, min(booking_date) AS first_booking_date,
        min(appointment_date) AS first_clinic_date, max(ref_to_local_code) AS clinic_speciality
    FROM oncology_clinic
    WHERE record_source = 'Booking'
    GROUP BY ALL
)
SELECT firsts.*, visit.appointment_attended, visit.appointment_attendance_status
FROM firsts
LEFT JOIN oncology_clinic visit ON visit.record_source = 'Appointment'
    AND visit.pas_number = firsts.pas_number AND visit.nhs_number = firsts.nhs_number
    AND visit.appointment_date = first_clinic_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY firsts.pas_number, firsts.nhs_number
    ORDER BY load_timestamp DESC, appointment_attended, appointment_attendance_status)
