-- uses: treatment_times
SELECT referral.r_number, rt_referral_date, min(given_at) AS treated_at,
    date_sub('day', rt_referral_date, treated_at)::int AS days_to_treatment,
    treated_at IS NOT NULL AS within_31_days
FROM rt_referral referral
LEFT JOIN treatment_times visit ON visit.r_number = referral.r_number
    AND rt_referral_date <= given_at AND given_at < rt_referral_date + INTERVAL 32 day
WHERE referral.r_number IS NOT NULL AND rt_referral_date IS NOT NULL
GROUP BY 1, 2
