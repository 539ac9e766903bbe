SELECT max(source_id) AS source_id, r_number,
    max(COLUMNS(['nhs_number', 'patient_name', 'speciality_referred', 'oncologist', 'referral_source'])),
    min(COLUMNS(['date_referred', 'date_received'])),
    max(COLUMNS(['date_triaged', 'clinic_date', 'clinic_type'])),
    max(trim(no_opa, ' ')) FILTER (trim(no_opa, ' ') != '') AS no_opa,
    string_agg(DISTINCT delay_reason, ';' ORDER BY delay_reason) AS delay_reason
FROM oncology_intake
GROUP BY r_number
