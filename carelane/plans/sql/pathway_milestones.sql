-- uses: rt_episode_tumour_group rt_episode_planning rt_episode_treatments rt_episode_oncology_link
-- uses: int_rt_booking_events
-- Everything known of an episode, once for each booking summary of its patient.
WITH episodes AS (
    SELECT r_number, rt_referral_date, max(COLUMNS(* EXCLUDE (r_number, rt_referral_date)))
    FROM (
        FROM rt_episodes
        UNION ALL BY NAME FROM rt_episode_tumour_group
        UNION ALL BY NAME FROM rt_episode_planning
        UNION ALL BY NAME FROM rt_episode_treatments
        UNION ALL BY NAME FROM rt_episode_oncology_link)
    GROUP BY r_number, rt_referral_date
)
SELECT episodes.*, booking.nhs_number AS booking_nhs_number, rcr_category, target_days,
    booking_completed_date, has_completed = 1 AS done, has_active_booking = 1 AS pending
FROM episodes
LEFT JOIN int_rt_booking_events booking USING (r_number)
LEFT JOIN dim_rcr_targets USING (rcr_category)
