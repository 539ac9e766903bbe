-- uses: fact_rt_pathway
SELECT oncologist,
    (row_number() OVER (
        PARTITION BY oncologist ORDER BY days_to_rcr_breach, rt_referral_date, r_number))::int AS position,
    r_number, rt_referral_date, rcr_category, next_treatment_date, days_to_rcr_breach,
    days_to_62_breach, operational_risk_group, booking_rag_status
FROM (
    SELECT DISTINCT ON (r_number, rt_referral_date) *
    FROM fact_rt_pathway
    WHERE is_active_pathway = 1 AND days_to_rcr_breach IS NOT NULL
    ORDER BY days_to_rcr_breach)
QUALIFY position <= 10
