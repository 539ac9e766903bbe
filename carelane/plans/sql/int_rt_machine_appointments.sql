SELECT activity_instance_id, machine, CAST(appt_start AS date) AS appt_date, appt_start, appt_end,
    r_number, activity_name,
    date_diff('microsecond', appt_start, appt_end) / 6e7 AS duration_minutes,
    coalesce(
        if(contains(lower(activity_name), 'closed'), 'CLOSE', NULL),
        if(contains(lower(appointment_status), 'cancelled'), 'CANCELLED', NULL),
        if(r_number IS NULL, 'CATCHUP', 'PATIENT')
    ) AS appt_type
FROM machine_appointments
