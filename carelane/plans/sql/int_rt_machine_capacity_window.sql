-- uses: int_rt_machine_appointments
SELECT machine, appt_date,
    min(appt_end) FILTER (starts_with(r_number, 'ZZZZ')) AS capacity_start,
    min(appt_start) FILTER (appt_type = 'CLOSE') AS capacity_end,
    date_diff('microsecond', capacity_start, capacity_end) / 6e7 AS capacity_minutes
FROM int_rt_machine_appointments
WHERE machine IS NOT NULL
GROUP BY machine, appt_date
HAVING capacity_minutes > 60
