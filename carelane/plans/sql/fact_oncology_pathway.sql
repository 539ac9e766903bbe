-- uses: oncology_wait_status
SELECT link.nhs_number, link.r_number, oncologist, speciality_referred, no_opa, referral_source,
    clinic_type, clinic_speciality, referral_date, link.date_received, first_booking_date,
    first_clinic_date, appointment_attendance_status,
    time_bucket(INTERVAL 1 month, referral_date::date) AS referral_month,
    time_bucket(INTERVAL 1 week, referral_date::date) AS referral_week,
    COLUMNS('^days_'), current_wait_days, timestamp '2025-06-27 06:00:00' AS load_timestamp,
    status.* EXCLUDE (r_number),
    if(current_wait_days > 21, 'RED', if(current_wait_days > 14, 'AMBER', 'GREEN')) AS clinic_rag,
    if(first_booking_date >= '2025-05-28', include_in_operational_reporting_flag, 0)
        AS last_30_day_booking_flag,
    if(first_clinic_date >= '2025-05-28', completed_operational_clinic_flag, 0)
        AS last_30_day_clinic_flag,
    time_bucket(INTERVAL 1 week, first_booking_date::date) AS booking_week_commencing,
    time_bucket(INTERVAL 1 week, first_clinic_date::date) AS clinic_week_commencing,
    if(week = 9, '8+ Weeks', format('{}-{} Weeks', week - 1, week)) AS wait_week_bucket,
    week AS wait_week_bucket_sort
FROM oncology_first_clinic link
JOIN oncology_wait_status status ON link.r_number IS NOT DISTINCT FROM status.r_number
JOIN int_oncology_referrals patient ON link.r_number IS NOT DISTINCT FROM patient.r_number,
LATERAL (SELECT ifnull(min(n), 9)::int AS week FROM range(1, 9) t (n) WHERE operational_wait_days < 7 * n)
