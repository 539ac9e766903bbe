-- uses: rt_episodes treatment_times
SELECT episode.r_number, rt_referral_date,
    (count(given_at) > 0)::int AS has_completed,
    (count(due_at) > 0)::int AS has_active_booking,
    (count(dropped_at) > 0)::int AS has_cancelled,
    min(given_at) AS first_completed_treat_date,
    min(due_at) AS next_treatment_date,
    max(note) FILTER (due_at IS NOT NULL) AS activity_note
FROM rt_episodes episode
LEFT JOIN treatment_times visit ON visit.r_number = episode.r_number
    AND rt_referral_date <= time AND time < ifnull(next_rt_referral_date, 'infinity')
GROUP BY ALL
