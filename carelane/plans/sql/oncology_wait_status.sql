-- uses: oncology_first_clinic
WITH facts AS (
    SELECT r_number, current_wait_days, days_to_clinic,
        no_opa IS NULL AS included,
        (referral_source IN ('SRH', 'IOW')) IS TRUE AS outside,
        (days_triage_to_clinic > 84) IS TRUE AS put_off,
        (included AND days_triage_to_clinic < 84) IS TRUE AS operational,
        included AND NOT outside AND first_clinic_date IS NULL AS unbooked,
        operational AND first_clinic_date <= timestamp '2025-06-27' AS seen,
        operational AND NOT seen AS ahead
    FROM oncology_first_clinic
    JOIN (SELECT r_number AS patient, no_opa, referral_source FROM int_oncology_referrals)
        ON r_number IS NOT DISTINCT FROM patient
)
SELECT r_number,
    included::int AS include_in_operational_reporting_flag,
    outside::int AS external_provider_flag,
    put_off::int AS deferred_followup_flag,
    operational::int AS operational_clinic_wait_flag,
    unbooked::int AS active_referral_flag,
    seen::int AS completed_operational_clinic_flag,
    ahead::int AS future_operational_clinic_flag,
    if(unbooked OR ahead OR seen, current_wait_days, NULL) AS operational_wait_days,
    if(ahead, days_to_clinic, NULL) AS future_booked_wait_days,
    CASE
        WHEN outside THEN 'External Provider'
        WHEN put_off THEN 'Deferred Follow-up'
        WHEN ahead THEN 'Future Booked'
        WHEN seen THEN 'Historic'
        ELSE 'Waiting'
    END AS patient_group,
    CASE
        WHEN unbooked THEN 1 WHEN ahead THEN 2 WHEN put_off THEN 3 WHEN seen THEN 4
        WHEN outside THEN 5 ELSE 99
    END AS patient_group_sort
FROM facts
