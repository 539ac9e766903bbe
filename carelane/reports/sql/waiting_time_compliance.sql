-- uses: fact_rt_pathway
SELECT time_bucket(INTERVAL 1 month, first_completed_treat_date::date) AS treat_month, tumour_group,
    count(*) AS treated, sum(cwt_31_day_flag)::bigint AS within_31,
    sum(valid_clinical_delay_flag)::bigint AS clinical_delays,
    count(oncology_referral_date) AS linked, sum(cwt_62_day_flag)::bigint AS within_62,
    within_31 / treated AS rate_31, within_62 / nullif(linked, 0) AS rate_62
FROM fact_rt_pathway
WHERE treated_flag = 1
GROUP BY treat_month, ROLLUP (tumour_group)
