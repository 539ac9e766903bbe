SELECT activity_instance_id, nhs_number, r_number, ct_date, appointment_status, resource_name, oncologist
FROM rt_ct
WHERE ct_date IS NOT NULL AND contains(lower(appointment_status), 'completed')
