-- uses: rt_episodes int_rt_ecad_events int_rt_ct_events
SELECT r_number, rt_referral_date,
    (SELECT max(ecad_date) FROM int_rt_ecad_events WHERE r_number = episode.r_number
        AND rt_referral_date <= ecad_date + INTERVAL 1 week AND ecad_date < ends) AS ecad_referral_date,
    scanned AS ct_date, (scanned IS NOT NULL)::int AS has_ct_flag
FROM (SELECT *, ifnull(next_rt_referral_date, 'infinity') AS ends FROM rt_episodes) episode,
LATERAL (
    SELECT min(ct_date) AS scanned FROM int_rt_ct_events
    WHERE r_number = episode.r_number AND rt_referral_date <= ct_date AND ct_date < ends)
