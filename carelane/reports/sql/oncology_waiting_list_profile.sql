-- uses: fact_oncology_pathway
SELECT speciality_referred, wait_week_bucket, wait_week_bucket_sort,
    count(*) FILTER (active_referral_flag = 1) AS unbooked,
    count(*) FILTER (future_operational_clinic_flag = 1) AS booked,
    count(*) FILTER (clinic_rag = 'RED') AS red,
    max(operational_wait_days) AS longest_wait_days,
    count(*) / sum(count(*)) OVER (PARTITION BY speciality_referred) AS share
FROM fact_oncology_pathway
WHERE 1 IN (active_referral_flag, future_operational_clinic_flag)
GROUP BY 1, 2, 3
