-- uses: pathway_milestones
SELECT r_number, rt_referral_date, booking_nhs_number,
    if(onc <= clinic, date_sub('day', onc, clinic), NULL)::int AS days_onc_to_clinic,
    if(clinic <= referred, date_sub('day', clinic, referred), NULL)::int AS days_clinic_to_rt,
    if(onc <= triage, date_sub('day', onc, triage), NULL)::int AS days_oncology_to_booking,
    if(triage <= clinic, date_sub('day', triage, clinic), NULL)::int
        AS days_oncology_booking_to_oncology_clinic,
    if(referred <= booked, date_sub('day', referred, booked), NULL)::int AS days_rt_to_booking,
    if(referred <= ct_date, date_sub('day', referred, ct_date), NULL)::int AS days_rt_to_ct,
    if(booked <= ct_date, date_sub('day', booked, ct_date), NULL)::int AS days_booking_to_ct,
    if(referred <= treated, date_sub('day', referred, treated), NULL)::int AS days_rt_to_treat,
    if(ecad <= treated, date_sub('day', ecad, treated), NULL)::int AS days_ecad_to_treat,
    if(ct_date <= treated, date_sub('day', ct_date, treated), NULL)::int AS days_ct_to_treat,
    date_sub('day', onc, treated)::int AS days_oncology_to_treatment,
    date_sub('day', referred, treated)::int AS days_rt_to_treatment,
    date_sub('day', ifnull(ecad, referred), next_treatment_date)::int AS days_ecad_to_treatment,
    ifnull(date_sub('day', onc, referred), 0)::int AS days_oncology_to_rt
FROM (
    SELECT *, oncology_referral_date AS onc, oncology_booking_date AS triage,
        oncology_clinic_date AS clinic, rt_referral_date AS referred, ecad_referral_date AS ecad,
        booking_completed_date AS booked, first_completed_treat_date AS treated
    FROM pathway_milestones)
