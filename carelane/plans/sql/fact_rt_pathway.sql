-- uses: rt_pathway_status rt_pathway_intervals rt_target_performance rt_booking_risk rt_breach_risk
WITH parts AS (
    SELECT *, timestamp '2025-06-27 06:00:00' AS load_timestamp,
        time_bucket(INTERVAL 1 week, rt_referral_date::date) AS rt_week_commencing,
        time_bucket(INTERVAL 1 week, ct_date::date) AS ct_week_commencing,
        time_bucket(INTERVAL 1 week, first_completed_treat_date::date) AS treat_week_commencing
    FROM pathway_milestones
    UNION ALL BY NAME FROM rt_pathway_status
    UNION ALL BY NAME FROM rt_pathway_intervals
    UNION ALL BY NAME FROM rt_target_performance
    UNION ALL BY NAME FROM rt_booking_risk
    UNION ALL BY NAME FROM rt_breach_risk
), pathways AS (
    SELECT max(COLUMNS(*)) FROM parts GROUP BY r_number, rt_referral_date, booking_nhs_number
)
SELECT rt_pathway_id, r_number, nhs_number, rt_referral_date, oncology_referral_date,
    oncology_booking_date, oncology_clinic_date, oncology_appointment_attendance_status,
    speciality_referred, ecad_referral_date, ct_date, first_completed_treat_date,
    next_treatment_date, diagnosis_icd10, icd_prefix, oncologist, rcr_category, target_days,
    booking_completed_date, activity_note, tumour_group, has_completed, has_active_booking,
    has_cancelled, has_ct_flag, rt_pathway_status, is_active_pathway, cwt_62_day_flag,
    cwt_31_day_flag, days_ecad_to_treatment, days_onc_to_clinic, days_clinic_to_rt,
    days_oncology_to_rt, days_rt_to_booking, days_rt_to_ct, days_booking_to_ct, days_rt_to_treat,
    days_ecad_to_treat, days_ct_to_treat, days_oncology_to_booking,
    days_oncology_booking_to_oncology_clinic, rcr_within_target_flag, rcr_breach_days,
    rcr_performance_band, predicted_breach_flag, predicted_breach_days, active_rcr_breach_flag,
    active_days_since_ecad, booking_rag_status, overdue_62_day, performance_group,
    include_in_analysis_flag, treated_flag, booking_open_flag, currently_breaching_62_flag,
    days_oncology_to_treatment, days_rt_to_treatment, valid_clinical_delay_flag, days_to_62_breach,
    days_to_rcr_breach, operational_start_date, operational_risk_group, rt_week_commencing,
    ct_week_commencing, treat_week_commencing, load_timestamp
FROM pathways
