-- uses: fact_oncology_pathway
WITH kept AS (
    SELECT *,
        first_clinic_date IS NOT NULL AS booked,
        (first_clinic_date > timestamp '2025-06-27') IS TRUE AS ahead,
        (days_triage_to_clinic <= 84) IS TRUE AS prompt,
        booked AND NOT prompt AS put_off,
        if(ahead, date_sub('day', referral_date, first_clinic_date), current_wait_days)::int AS charted,
        (SELECT ifnull(min(n), 9)::int FROM range(1, 9) t (n) WHERE charted < 7 * n) AS week
    FROM fact_oncology_pathway
    WHERE no_opa IS DISTINCT FROM 'Duplicate'
)
SELECT nhs_number, r_number, oncologist, speciality_referred, no_opa, clinic_type, referral_source,
    clinic_speciality, referral_date, date_received, first_booking_date, first_clinic_date,
    appointment_attendance_status, referral_month, referral_week,
    booked::int AS has_clinic,
    if(referral_source IS NULL, 0, active_referral_flag) AS active_referral_flag,
    external_provider_flag,
    1 - include_in_operational_reporting_flag AS non_standard_pathway_flag,
    days_to_clinic, current_wait_days, days_referral_to_received,
    date_diff('day', ifnull(date_received, referral_date), first_booking_date)::int
        AS days_received_to_triage,
    days_triage_to_clinic, load_timestamp, charted AS wait_days_for_chart, clinic_rag,
    CASE
        WHEN put_off THEN 'Deferred Follow-up'
        WHEN ahead THEN 'Future Booked'
        WHEN booked THEN 'Historic'
        WHEN external_provider_flag = 1 THEN 'External Provider'
        ELSE 'Waiting'
    END AS patient_group,
    include_in_operational_reporting_flag,
    if(week = 9, '8+ Weeks', format('{}-{} Weeks', week - 1, week)) AS wait_week_bucket,
    week AS wait_week_bucket_sort,
    if(prompt AND ahead AND no_opa IS NULL, days_to_clinic, NULL) AS future_booked_wait_days,
    if(first_clinic_date >= '2025-05-28', 1, 0) AS last_30_day_clinic_flag,
    if(first_booking_date > '2025-05-28', 1, 0) AS last_30_day_booking_flag,
    prompt::int AS operational_clinic_wait_flag,
    clinic_week_commencing,
    CASE WHEN NOT booked THEN 1 WHEN ahead AND prompt THEN 2 WHEN put_off THEN 3 ELSE 4 END
        AS patient_group_sort,
    (prompt AND NOT ahead AND no_opa IS NULL)::int AS completed_operational_clinic_flag,
    booking_week_commencing
FROM kept
