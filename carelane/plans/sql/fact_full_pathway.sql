-- uses: fact_rt_pathway
SELECT pathway_id, nhs_number, r_number, treatment_modality, oncology_referral_date,
    oncology_booking_date, oncology_clinic_date, oncology_appointment_attendance_status,
    rt_referral_date, booking_completed_date, ct_date, treatment_date, ecad_referral_date,
    rt_week_commencing, ct_week_commencing, treat_week_commencing, has_active_booking,
    has_completed, has_ct_flag, valid_clinical_delay_flag, rcr_category,
    days_oncology_booking_to_oncology_clinic, days_oncology_to_booking, days_onc_to_clinic,
    days_clinic_to_rt, days_oncology_to_rt, days_rt_to_booking, days_booking_to_ct,
    days_ct_to_treat, days_oncology_to_treatment, days_rt_to_treatment, days_ecad_to_treatment,
    cwt_31_day_flag, cwt_62_day_flag, target_days, performance_group, days_to_62_breach,
    predicted_breach_flag, overdue_62_day, operational_risk_group, active_rcr_breach_flag,
    days_to_rcr_breach, booking_rag_status, next_treatment_date, oncologist, tumour_group,
    speciality_referred, activity_note, load_timestamp
FROM (
    SELECT *, rt_pathway_id AS pathway_id, first_completed_treat_date AS treatment_date,
        'RT' AS treatment_modality
    FROM fact_rt_pathway)
WHERE performance_group != 'Exclude'
