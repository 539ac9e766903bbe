-- The ids on every staged row, with the table that it stands in.
SELECT 'rt_referral' AS source, r_number, nhs_number, NULL AS pas_number FROM rt_referral
UNION ALL SELECT 'rt_booking', r_number, nhs_number, pas_number FROM rt_booking
UNION ALL SELECT 'rt_ecad', r_number, nhs_number, pas_number FROM rt_ecad
UNION ALL SELECT 'rt_ct', r_number, nhs_number, pas_number FROM rt_ct
UNION ALL SELECT 'rt_treat', r_number, nhs_number, pas_number FROM rt_treat
UNION ALL SELECT 'oncology_intake', r_number, nhs_number, NULL FROM oncology_intake
UNION ALL SELECT 'oncology_clinic', NULL, nhs_number, pas_number FROM oncology_clinic
