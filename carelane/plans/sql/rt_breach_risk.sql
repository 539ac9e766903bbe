-- uses: pathway_milestones
SELECT r_number, rt_referral_date, booking_nhs_number,
    ifnull(ecad_referral_date, rt_referral_date) AS operational_start_date,
    date_sub('day', operational_start_date, waiting_until)::int AS active_days_since_ecad,
    target_days - active_days_since_ecad AS days_to_rcr_breach,
    62 - date_sub('day', oncology_referral_date, waiting_until)::int AS days_to_62_breach,
    if(days_to_rcr_breach < 0, 1, 0) AS active_rcr_breach_flag,
    if(days_to_62_breach < 0, 1, 0) AS currently_breaching_62_flag,
    if(pending AND rt_referral_date + INTERVAL 62 day < waiting_until, 1, 0) AS overdue_62_day,
    CASE
        WHEN done THEN 'Completed'
        WHEN active_days_since_ecad > target_days THEN 'Breaching'
        WHEN active_days_since_ecad > target_days - 7 THEN 'At Risk'
        ELSE 'Within Target'
    END AS operational_risk_group
FROM (SELECT *, if(done, NULL, timestamp '2025-06-27') AS waiting_until FROM pathway_milestones)
