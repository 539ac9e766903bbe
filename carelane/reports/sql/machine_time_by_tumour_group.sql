-- uses: int_rt_machine_appointments rt_episode_tumour_group
WITH slots AS (
    SELECT *,
        (SELECT max(rt_referral_date) FROM rt_episodes WHERE r_number = slot.r_number
            AND rt_referral_date <= appt_start
            AND appt_start < ifnull(next_rt_referral_date, 'infinity')) AS rt_referral_date
    FROM int_rt_machine_appointments slot
    WHERE appt_type = 'PATIENT' AND appt_end > appt_start
)
SELECT ifnull(tumour_group, 'No Episode') AS tumour_group,
    time_bucket(INTERVAL 1 month, appt_date) AS appt_month, count(*) AS slots,
    sum(date_diff('microsecond', appt_start, appt_end)) / 6e7 AS minutes,
    count(DISTINCT (r_number, rt_referral_date)) FILTER (rt_referral_date IS NOT NULL) AS episodes
FROM slots LEFT JOIN rt_episode_tumour_group USING (r_number, rt_referral_date)
GROUP BY ALL
