-- uses: pathway_milestones
SELECT r_number, rt_referral_date, booking_nhs_number, rcr_category, target_days, booking_completed_date,
    CASE
        WHEN done THEN 'Treated'
        WHEN pending THEN 'Active'
        WHEN has_cancelled = 1 THEN 'Closed - Cancelled'
        WHEN booking_completed_date IS NOT NULL THEN 'Closed - No Treatment'
        ELSE 'Awaiting Booking'
    END AS rt_pathway_status,
    if(done, 'Historic', if(pending, 'Active', 'Exclude')) AS performance_group,
    done::int AS treated_flag,
    (pending AND NOT done)::int AS is_active_pathway,
    (pending OR done)::int AS include_in_analysis_flag,
    (booking_completed_date IS NULL)::int AS booking_open_flag
FROM pathway_milestones
