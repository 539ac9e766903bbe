-- uses: int_rt_machine_capacity_window
WITH slots AS (
    SELECT DISTINCT machine, appt_date, appt_start, appt_end
    FROM int_rt_machine_appointments
    WHERE appt_type = 'PATIENT' AND appt_end > appt_start
), cuts AS (
    SELECT DISTINCT machine, appt_date, cut
    FROM int_rt_machine_capacity_window LEFT JOIN slots USING (machine, appt_date),
        unnest([capacity_start, capacity_end, appt_start, appt_end]) t (cut)
    WHERE cut BETWEEN capacity_start AND capacity_end
), pieces AS (
    SELECT machine, appt_date,
        date_diff('microsecond', cut, lead(cut) OVER (PARTITION BY machine, appt_date ORDER BY cut)) AS micros,
        (SELECT count(*) FROM slots WHERE machine = cuts.machine AND appt_date = cuts.appt_date
            AND appt_start <= cut AND cut < appt_end) AS depth
    FROM cuts
)
SELECT machine, appt_date,
    ifnull(sum(micros) FILTER (depth > 0), 0) / 6e7 AS busy_minutes,
    ifnull(sum(micros) FILTER (depth > 1), 0) / 6e7 AS double_booked_minutes,
    ifnull(sum(micros) FILTER (depth = 0), 0) / 6e7 AS idle_minutes,
    ifnull(max(micros) FILTER (depth = 0), 0) / 6e7 AS longest_idle_minutes
FROM pieces
GROUP BY ALL
