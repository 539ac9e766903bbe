-- uses: fact_oncology_pathway fact_rt_pathway fact_rt_machine_capacity dim_rcr_category
-- uses: dim_rcr_targets int_oncology_referrals int_oncology_clinic_events int_oncology_events
-- uses: int_rt_referral int_rt_booking_events int_rt_ecad_events int_rt_ct_events
-- uses: int_rt_treat_events int_rt_treat_summary int_rt_machine_appointments
-- uses: int_rt_machine_capacity_window fact_predicted_rt_demand fact_full_pathway
SELECT 'fact_oncology_pathway' AS model, count(*) AS row_count FROM fact_oncology_pathway
UNION ALL SELECT 'fact_rt_pathway', count(*) FROM fact_rt_pathway
UNION ALL SELECT 'fact_rt_machine_capacity', count(*) FROM fact_rt_machine_capacity
UNION ALL SELECT 'dim_rcr_category', count(*) FROM dim_rcr_category
UNION ALL SELECT 'dim_rcr_targets', count(*) FROM dim_rcr_targets
UNION ALL SELECT 'int_oncology_referrals', count(*) FROM int_oncology_referrals
UNION ALL SELECT 'int_oncology_clinic_events', count(*) FROM int_oncology_clinic_events
UNION ALL SELECT 'int_oncology_events', count(*) FROM int_oncology_events
UNION ALL SELECT 'int_rt_referral', count(*) FROM int_rt_referral
UNION ALL SELECT 'int_rt_booking_events', count(*) FROM int_rt_booking_events
UNION ALL SELECT 'int_rt_ecad_events', count(*) FROM int_rt_ecad_events
UNION ALL SELECT 'int_rt_ct_events', count(*) FROM int_rt_ct_events
UNION ALL SELECT 'int_rt_treat_events', count(*) FROM int_rt_treat_events
UNION ALL SELECT 'int_rt_treat_summary', count(*) FROM int_rt_treat_summary
UNION ALL SELECT 'int_rt_machine_appointments', count(*) FROM int_rt_machine_appointments
UNION ALL SELECT 'int_rt_machine_capacity_window', count(*) FROM int_rt_machine_capacity_window
UNION ALL SELECT 'fact_predicted_rt_demand', count(*) FROM fact_predicted_rt_demand
UNION ALL SELECT 'fact_full_pathway', count(*) FROM fact_full_pathway
