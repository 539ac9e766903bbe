-- uses: grouped_episodes
WITH episodes AS (
    SELECT grouped.*, next_rt_referral_date,
        (SELECT min(dropped_at) FROM treatment_times
            WHERE r_number = grouped.r_number AND time >= grouped.rt_referral_date) AS cancelled_at
    FROM grouped_episodes grouped
    JOIN rt_episodes episode ON grouped.rt_referral_date = episode.rt_referral_date
        AND grouped.r_number IS NOT DISTINCT FROM episode.r_number
), waits AS (
    SELECT tumour_group, (first_completed_treat_date <= '2025-06-27') IS TRUE AS ended,
        date_sub('day', rt_referral_date, least(
            first_completed_treat_date, timestamp '2025-06-27', next_rt_referral_date,
            if(has_completed + has_active_booking = 0, cancelled_at, NULL)))::int AS day
    FROM episodes
    WHERE rt_referral_date <= '2025-06-27'
), days AS (
    SELECT tumour_group, day,
        (SELECT count(*) FROM waits longer
            WHERE longer.tumour_group = waits.tumour_group AND longer.day >= waits.day) AS waiting,
        count(*) FILTER (ended) AS treated
    FROM waits
    GROUP BY tumour_group, day
)
SELECT *, 1 - product(1 - treated / waiting) OVER (PARTITION BY tumour_group ORDER BY day) AS share_treated
FROM days
