-- uses: fact_oncology_pathway
SELECT nhs_number, first_clinic_date, oncologist, speciality_referred
FROM fact_oncology_pathway
WHERE starts_with(lower(clinic_type), 'clin')
    AND timestamp '2025-06-27' <= first_clinic_date AND first_clinic_date <= timestamp '2025-07-27'
