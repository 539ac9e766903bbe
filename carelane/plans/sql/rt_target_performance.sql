-- uses: pathway_milestones
WITH waits AS (
    SELECT *, date_sub('day', rt_referral_date, first_completed_treat_date) AS since_rt,
        date_sub('day', oncology_referral_date, first_completed_treat_date) AS since_oncology,
        date_sub('day', ecad_referral_date, first_completed_treat_date)::int - target_days AS late_by
    FROM pathway_milestones
)
SELECT r_number, rt_referral_date, booking_nhs_number,
    if(since_rt <= 31, 1, 0) AS cwt_31_day_flag,
    if(since_oncology <= 62, 1, 0) AS cwt_62_day_flag,
    if(since_rt > 31 AND late_by <= 0, 1, 0) AS valid_clinical_delay_flag,
    if(done, if(late_by <= 0, 1, 0), NULL) AS rcr_within_target_flag,
    late_by AS rcr_breach_days,
    CASE
        WHEN NOT done THEN NULL
        WHEN ecad_referral_date IS NULL THEN 'No ECAD'
        WHEN late_by <= 0 THEN 'Within Target'
        WHEN late_by <= 7 THEN 'Minor Breach'
        ELSE 'Major Breach'
    END AS rcr_performance_band
FROM waits
