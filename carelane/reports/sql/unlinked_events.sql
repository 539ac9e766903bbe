-- uses: rt_episodes int_rt_ecad_events int_rt_ct_events int_rt_treat_events
WITH dated (event_type, activity_instance_id, r_number, event_time) AS (
    SELECT 'ecad', activity_instance_id, r_number, ecad_date FROM int_rt_ecad_events
    UNION ALL SELECT 'ct', activity_instance_id, r_number, ct_date FROM int_rt_ct_events
    UNION ALL SELECT 'treat', activity_instance_id, r_number, first_treat_date FROM int_rt_treat_events
)
SELECT *,
    if(r_number IS NULL, 'no patient id',
        if(r_number IN (SELECT r_number FROM rt_episodes), 'outside episodes', 'no referral')) AS reason
FROM dated
WHERE NOT EXISTS (
    FROM rt_episodes
    WHERE r_number = dated.r_number
        AND rt_referral_date <= event_time + to_days(if(event_type = 'ecad', 7, 0))
        AND event_time < ifnull(next_rt_referral_date, 'infinity'))
