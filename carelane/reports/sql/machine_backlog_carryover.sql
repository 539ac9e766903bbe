-- uses: fact_rt_machine_capacity
WITH RECURSIVE days AS MATERIALIZED (
    SELECT machine, appt_date, row_number() OVER (PARTITION BY machine ORDER BY appt_date) AS n,
        ((ifnull(demand_minutes, 0) - net_capacity_minutes) * 6e7)::bigint AS excess
    FROM fact_rt_machine_capacity
), carried (machine, appt_date, n, backlog, days_behind) AS (
    SELECT DISTINCT machine, NULL::date, 0::bigint, 0::bigint, 0 FROM days
    UNION ALL
    SELECT days.machine, days.appt_date, days.n, greatest(backlog + excess, 0),
        if(backlog + excess > 0, days_behind + 1, 0)
    FROM carried JOIN days ON days.machine = carried.machine AND days.n = carried.n + 1
)
SELECT machine, appt_date, backlog / 6e7 AS backlog_minutes, days_behind FROM carried WHERE n > 0
