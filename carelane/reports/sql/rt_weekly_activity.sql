-- uses: fact_full_pathway
SELECT tumour_group, week AS week_commencing,
    count(*) FILTER (rt_week_commencing = week) AS referrals,
    count(*) FILTER (ct_week_commencing = week) AS scans,
    count(*) FILTER (treat_week_commencing = week) AS treatment_starts
FROM (
    SELECT *, unnest(list_distinct([rt_week_commencing, ct_week_commencing, treat_week_commencing])) AS week
    FROM fact_full_pathway)
GROUP BY ALL
