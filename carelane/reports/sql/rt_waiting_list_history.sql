-- uses: grouped_episodes
SELECT monday::date AS census_date, tumour_group, count(*) AS waiting,
    count(*) FILTER (date_sub('day', rt_referral_date, monday) > 31) AS over_31_days,
    count(*) FILTER (date_sub('day', rt_referral_date, monday) > 62) AS over_62_days,
    max(date_sub('day', rt_referral_date, monday))::int AS longest_wait_days
FROM (SELECT timestamp '2025-06-23' - to_weeks(n::int) AS monday FROM range(52) t (n))
JOIN grouped_episodes
    ON rt_referral_date < monday AND monday <= ifnull(first_completed_treat_date, 'infinity')
WHERE 1 IN (has_completed, has_active_booking)
GROUP BY ALL
