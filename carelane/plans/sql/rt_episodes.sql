-- uses: int_rt_referral
SELECT md5(nhs_number || CAST(rt_referral_date AS varchar)) AS rt_pathway_id,
    r_number, nhs_number, rt_referral_date,
    min(rt_referral_date) OVER later AS next_rt_referral_date,
    oncologist, diagnosis_icd10, upper(translate(diagnosis_icd10, '.', ''))[:3] AS icd_prefix
FROM int_rt_referral
WINDOW later AS (
    PARTITION BY nhs_number ORDER BY rt_referral_date, r_number
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
