SELECT DISTINCT ON (r_number, rt_referral_date) * EXCLUDE (activity_name)
FROM rt_referral
WHERE rt_referral_date IS NOT NULL
ORDER BY nhs_number, oncologist, activity_name, diagnosis_icd10
