-- uses: int_rt_machine_appointments
WITH slots AS (
    SELECT r_number, appt_start, appt_date,
        lag(appt_start) OVER (PARTITION BY r_number ORDER BY appt_start) + INTERVAL 14 day AS reach
    FROM int_rt_machine_appointments
    WHERE appt_type = 'PATIENT' AND appt_start IS NOT NULL
)
SELECT r_number, min(appt_start) AS course_start, max(appt_start) AS course_end, count(*) AS slots,
    count(DISTINCT appt_date) AS treatment_days
FROM (
    SELECT *, count(*) FILTER (appt_start > reach) OVER (PARTITION BY r_number ORDER BY appt_start) AS course
    FROM slots)
GROUP BY r_number, course
