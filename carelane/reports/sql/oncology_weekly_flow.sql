-- uses: fact_oncology_pathway
SELECT speciality_referred, week AS week_commencing,
    count(*) FILTER (referral_week = week) AS referrals,
    count(*) FILTER (booking_week_commencing = week) AS bookings,
    count(*) FILTER (clinic_week_commencing = week) AS clinics,
    (sum(referrals - clinics) OVER (PARTITION BY speciality_referred ORDER BY week))::bigint AS queue,
    avg(days_to_clinic) FILTER (clinic_week_commencing = week) AS mean_days_to_clinic
FROM (
    SELECT *, unnest(list_distinct([referral_week, booking_week_commencing, clinic_week_commencing])) AS week
    FROM fact_oncology_pathway
    WHERE include_in_operational_reporting_flag = 1)
GROUP BY speciality_referred, week
