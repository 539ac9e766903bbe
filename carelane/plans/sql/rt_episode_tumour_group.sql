-- uses: rt_episodes
SELECT r_number, rt_referral_date, diagnosis_icd10, icd_prefix,
    coalesce(
        (SELECT first(tumour_group ORDER BY priority, tumour_group) FROM icd_ranges
            WHERE include_flag = 1 AND code_start <= icd_prefix AND icd_prefix <= code_end),
        if(diagnosis_icd10 IS NULL, 'Missing ICD', 'Unmapped')
    ) AS tumour_group
FROM rt_episodes
