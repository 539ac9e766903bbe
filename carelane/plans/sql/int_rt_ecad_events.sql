SELECT * RENAME (ecad AS ecad_date)
FROM rt_ecad
WHERE ecad IS NOT NULL AND (appointment_status = 'Cancelled') IS NOT TRUE
