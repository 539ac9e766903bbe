-- uses: fact_oncology_pathway_legacy
SELECT ifnull(was.patient_group, 'Dropped') AS legacy_group, now.patient_group AS current_group,
    count(*) AS patients,
    count(*) FILTER (was.active_referral_flag != now.active_referral_flag) AS active_changed,
    count(*) FILTER (was.wait_week_bucket != now.wait_week_bucket) AS bucket_changed
FROM fact_oncology_pathway now
LEFT JOIN fact_oncology_pathway_legacy was ON was.r_number IS NOT DISTINCT FROM now.r_number
GROUP BY ALL
