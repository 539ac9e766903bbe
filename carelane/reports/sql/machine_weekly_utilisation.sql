-- uses: fact_rt_machine_capacity
WITH weeks AS (
    SELECT machine, time_bucket(INTERVAL 1 week, appt_date) AS week_commencing, count(*) AS open_days,
        count(*) FILTER (capacity_status = 'Over Capacity') AS over_capacity_days,
        count(*) FILTER (capacity_status = 'High Pressure') AS high_pressure_days,
        sum(lost_minutes) AS lost_minutes, sum(net_capacity_minutes) AS net_capacity_minutes,
        ifnull(sum(demand_minutes), 0) AS demand_minutes,
        ifnull(sum(demand_minutes), 0) / greatest(sum(net_capacity_minutes), 1) AS utilisation
    FROM fact_rt_machine_capacity
    GROUP BY ALL
)
SELECT weeks.*, earlier.utilisation AS previous_utilisation
FROM weeks
LEFT JOIN weeks earlier
    ON earlier.machine = weeks.machine AND earlier.week_commencing + 7 = weeks.week_commencing
