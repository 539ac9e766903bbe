-- uses: dim_rcr_category
SELECT rcr_category, raw_activity_name, target_days, target_hours,
    (SELECT count(*) FROM rt_booking WHERE activity_name = raw_activity_name) AS bookings
FROM dim_rcr_category JOIN dim_rcr_targets USING (rcr_category)
