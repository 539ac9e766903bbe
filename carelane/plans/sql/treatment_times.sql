-- uses: int_rt_treat_events
-- Each appointment's time, in the column for its state.
SELECT r_number, first_treat_date AS time, activity_note AS note,
    if(appointment_status_group = 'Completed', time, NULL) AS given_at,
    if(appointment_status_group IN ('Open', 'In Progress'), time, NULL) AS due_at,
    if(appointment_status_group = 'Cancelled', time, NULL) AS dropped_at
FROM int_rt_treat_events
