-- uses: treatment_times
SELECT r_number, (count(given_at) > 0)::int AS has_completed,
    if(max(due_at) >= '2025-06-27', 1, 0) AS has_active_booking,
    (count(dropped_at) > 0)::int AS has_cancelled, min(given_at) AS first_completed_treat_date
FROM treatment_times
GROUP BY r_number
