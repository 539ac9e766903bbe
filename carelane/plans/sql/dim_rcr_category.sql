-- uses: dim_rcr_targets
SELECT 'Bookings ' || rcr_category AS raw_activity_name, rcr_category FROM dim_rcr_targets
