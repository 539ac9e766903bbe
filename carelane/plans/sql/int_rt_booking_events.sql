-- uses: dim_rcr_category
WITH tasks AS (
    SELECT r_number, nhs_number, (booking_status = 'Completed') IS TRUE AS done,
        if(done, booking_completed_date, NULL) AS done_at,
        (SELECT rcr_category FROM dim_rcr_category WHERE raw_activity_name = activity_name) AS urgency
    FROM rt_booking
)
SELECT r_number, nhs_number, min(done_at) AS booking_completed_date,
    (count(done_at) > 0)::int AS has_valid_booking_timestamp,
    bool_or(done)::int AS booking_completed_flag, min(urgency) AS rcr_category
FROM tasks
GROUP BY ALL
