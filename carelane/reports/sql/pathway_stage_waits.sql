-- uses: fact_full_pathway
SELECT tumour_group, stage, count(*) AS pathways, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days, max(days) AS max_days
FROM fact_full_pathway
UNPIVOT (days FOR stage IN (
    days_oncology_to_booking, days_oncology_booking_to_oncology_clinic, days_clinic_to_rt,
    days_rt_to_booking, days_booking_to_ct, days_ct_to_treat))
GROUP BY ALL
