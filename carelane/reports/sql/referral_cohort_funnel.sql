-- uses: pathway_milestones
WITH links AS (
    SELECT patient.r_number AS patient, has_ct_flag, has_completed
    FROM pathway_milestones episode
    JOIN fact_oncology_pathway patient
        ON patient.nhs_number = episode.nhs_number AND referral_date <= rt_referral_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY episode.r_number, rt_referral_date ORDER BY referral_date DESC, patient.r_number)
), onward AS (
    SELECT patient, count(*) AS linked, max(has_ct_flag) AS scan, max(has_completed) AS treatment
    FROM links
    GROUP BY patient
)
SELECT referral_month, speciality_referred, count(*) AS patients,
    count(first_booking_date) AS clinic_booked,
    count(*) FILTER (first_clinic_date <= timestamp '2025-06-27') AS clinic_reached,
    count(linked) AS rt_referred, count(*) FILTER (scan = 1) AS scanned,
    count(*) FILTER (treatment = 1) AS treated, ifnull(sum(linked), 0)::bigint AS episodes,
    treated / patients AS treated_share
FROM fact_oncology_pathway
LEFT JOIN onward ON patient IS NOT DISTINCT FROM r_number
GROUP BY referral_month, speciality_referred
