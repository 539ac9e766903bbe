-- uses: fact_rt_pathway
SELECT rcr_category, treat_week_commencing, count(*) AS treated,
    count(*) FILTER (rcr_performance_band = 'Within Target') AS within_target,
    count(*) FILTER (rcr_performance_band = 'Minor Breach') AS minor_breach,
    count(*) FILTER (rcr_performance_band = 'Major Breach') AS major_breach,
    count(*) FILTER (rcr_performance_band = 'No ECAD') AS no_ecad,
    max(rcr_breach_days) AS worst_breach_days,
    sum(within_target) OVER lately / sum(treated) OVER lately AS rate_4_weeks
FROM fact_rt_pathway
WHERE treated_flag = 1
GROUP BY 1, 2
WINDOW lately AS (PARTITION BY rcr_category ORDER BY treat_week_commencing RANGE INTERVAL 3 week PRECEDING)
