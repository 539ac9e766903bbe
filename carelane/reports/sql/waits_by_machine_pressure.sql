-- uses: grouped_episodes fact_rt_machine_capacity
WITH treated AS (
    SELECT r_number, rt_referral_date, tumour_group,
        date_sub('day', rt_referral_date, first_completed_treat_date) AS wait,
        (SELECT min(resource_name) FROM int_rt_treat_events
            WHERE r_number = episode.r_number AND first_treat_date = first_completed_treat_date
                AND appointment_status_group = 'Completed') AS machine
    FROM grouped_episodes episode
    WHERE has_completed = 1
), loads AS (
    SELECT tumour_group, wait,
        sum((ifnull(demand_minutes, 0) * 60e6)::bigint) AS demand,
        sum((net_capacity_minutes * 60e6)::bigint) AS net
    FROM treated
    LEFT JOIN fact_rt_machine_capacity capacity ON capacity.machine = treated.machine
        AND appt_date BETWEEN rt_referral_date::date AND rt_referral_date::date + 31
    GROUP BY r_number, rt_referral_date, tumour_group, wait
)
SELECT tumour_group,
    CASE
        WHEN net IS NULL THEN 'Unknown'
        WHEN demand > net THEN 'Over Capacity'
        WHEN 10 * demand > 9 * net THEN 'High Pressure'
        WHEN 4 * demand > 3 * net THEN 'Moderate'
        ELSE 'OK'
    END AS pressure,
    count(*) AS episodes, count(*) FILTER (wait <= 31) AS within_31, avg(wait) AS mean_wait_days
FROM loads
GROUP BY ALL
