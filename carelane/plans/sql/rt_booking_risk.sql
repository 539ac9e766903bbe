-- uses: pathway_milestones
SELECT r_number, rt_referral_date, booking_nhs_number,
    if(pending AND NOT done, to_booking - target_days, NULL)::int AS predicted_breach_days,
    if(predicted_breach_days > 0, 1, 0) AS predicted_breach_flag,
    CASE
        WHEN to_start IS NULL THEN 'Unbooked'
        WHEN to_start <= target_days THEN 'GREEN'
        WHEN to_start <= 31 THEN 'AMBER'
        ELSE 'RED'
    END AS booking_rag_status
FROM (
    SELECT *, date_sub('day', ecad_referral_date, booking_completed_date) AS to_booking,
        date_sub('day', ifnull(ecad_referral_date, rt_referral_date), next_treatment_date) AS to_start
    FROM pathway_milestones)
