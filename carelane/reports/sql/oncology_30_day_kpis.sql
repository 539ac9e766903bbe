-- uses: fact_oncology_pathway
SELECT grouping(oncologist) = 1 AS is_total, oncologist,
    count(*) FILTER (active_referral_flag = 1) AS waiting,
    avg(current_wait_days) FILTER (active_referral_flag = 1) AS mean_current_wait,
    count(*) FILTER (last_30_day_booking_flag = 1) AS recent_bookings,
    avg(days_received_to_triage) FILTER (last_30_day_booking_flag = 1) AS mean_days_to_triage,
    count(*) FILTER (last_30_day_clinic_flag = 1) AS recent_clinics,
    avg(days_to_clinic) FILTER (last_30_day_clinic_flag = 1) AS mean_days_to_clinic,
    count(*) FILTER (future_operational_clinic_flag = 1) AS future_clinics,
    avg(future_booked_wait_days) FILTER (future_operational_clinic_flag = 1) AS mean_future_wait
FROM fact_oncology_pathway
GROUP BY ROLLUP (oncologist)
