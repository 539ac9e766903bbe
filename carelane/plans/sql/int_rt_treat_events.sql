SELECT activity_instance_id, nhs_number, r_number, first_treat_date, appointment_status,
    resource_name, treat_activity_name, oncologist, activity_note,
    CASE
        WHEN regexp_matches(appointment_status, '(?i)cancel') THEN 'Cancelled'
        WHEN regexp_matches(appointment_status, '(?i)^(manually )?completed') THEN 'Completed'
        WHEN regexp_matches(appointment_status, '(?i)^partially completed') THEN 'In Progress'
        WHEN regexp_matches(appointment_status, '(?i)open') THEN 'Open'
        ELSE 'Other'
    END AS appointment_status_group
FROM rt_treat
WHERE first_treat_date IS NOT NULL
