-- uses: int_rt_referral fact_oncology_pathway
SELECT episode.r_number, rt_referral_date, episode.nhs_number,
    referral_date AS oncology_referral_date, first_booking_date AS oncology_booking_date,
    first_clinic_date AS oncology_clinic_date,
    appointment_attendance_status AS oncology_appointment_attendance_status, speciality_referred
FROM int_rt_referral episode
LEFT JOIN fact_oncology_pathway earlier
    ON earlier.nhs_number = episode.nhs_number AND referral_date <= rt_referral_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY episode.r_number, rt_referral_date ORDER BY referral_date DESC, earlier.r_number)
