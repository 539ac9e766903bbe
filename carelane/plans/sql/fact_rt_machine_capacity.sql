-- uses: int_rt_machine_capacity_window
WITH stretches AS (
    SELECT machine, appt_date, appt_start, date_diff('microsecond', appt_start, appt_end) AS micros,
        coalesce(max(appt_type) FILTER (appt_type IN ('PATIENT', 'CLOSE')), 'LOST') AS kind
    FROM int_rt_machine_appointments
    GROUP BY machine, appt_date, appt_start, appt_end
), days AS (
    SELECT day.*,
        sum(micros) FILTER (kind = 'PATIENT') AS used,
        coalesce(sum(micros) FILTER (kind = 'LOST'), 0) AS lost,
        date_diff('microsecond', capacity_start, capacity_end) AS hours
    FROM int_rt_machine_capacity_window day
    LEFT JOIN stretches s ON (s.machine, s.appt_date) = (day.machine, day.appt_date)
        AND capacity_start <= appt_start AND appt_start < capacity_end
    GROUP BY ALL
)
SELECT * EXCLUDE (used, lost, hours, net, floored),
    lost / 6e7 AS lost_minutes,
    net / 6e7 AS net_capacity_minutes,
    used / 6e7 AS demand_minutes,
    sign(used) * ((2000 * abs(used) + floored) // (2 * floored)) / 1e1 AS utilisation_pct,
    (used - net) / 6e7 AS variance_minutes,
    if(used > net, 'Over Capacity',
        if(10 * used > 9 * net, 'High Pressure', if(4 * used > 3 * net, 'Moderate', 'OK'))
    ) AS capacity_status
FROM (SELECT *, hours - lost AS net, greatest(net, 60000000) AS floored FROM days)
