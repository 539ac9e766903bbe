-- uses: rt_episodes int_rt_ecad_events
SELECT r_number, rt_referral_date, max(ecad_date) AS ecad_in_use,
    max(ecad_date) FILTER (NOT contains(lower(ifnull(appointment_status, '')), 'cancel')) AS uncancelled_ecad
FROM rt_episodes JOIN int_rt_ecad_events USING (r_number)
WHERE rt_referral_date <= ecad_date + INTERVAL 1 week
    AND ecad_date < ifnull(next_rt_referral_date, 'infinity')
GROUP BY ALL
HAVING ecad_in_use IS DISTINCT FROM uncancelled_ecad
