-- uses: oncology_first_clinic
SELECT nhs_number, referral_date, first_booking_date, first_clinic_date, appointment_attendance_status
FROM oncology_first_clinic
QUALIFY r_number IS NOT DISTINCT FROM min(r_number) OVER (PARTITION BY nhs_number, referral_date)
