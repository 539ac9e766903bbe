-- uses: pathway_milestones
WITH episodes AS (
    SELECT *, (
        SELECT min(task.booking_completed_date) FROM rt_booking task
        WHERE task.r_number = episode.r_number AND booking_status = 'Completed'
            AND ifnull(booking_due_date, task.booking_completed_date) >= rt_referral_date
            AND ifnull(booking_due_date, task.booking_completed_date)
                < ifnull(next_rt_referral_date, 'infinity')) AS own_booking_date
    FROM pathway_milestones episode
    WHERE done OR pending
)
SELECT DISTINCT r_number, rt_referral_date, stage, start_time, end_time
FROM episodes, LATERAL (VALUES
    ('clinic booking to clinic', oncology_booking_date, oncology_clinic_date),
    ('clinic to referral', oncology_clinic_date, rt_referral_date),
    ('referral to booking', rt_referral_date, own_booking_date),
    ('booking to scan', own_booking_date, ct_date),
    ('scan to treatment', ct_date, first_completed_treat_date),
    ('ECAD to treatment', ecad_referral_date, first_completed_treat_date)
) stages (stage, start_time, end_time)
WHERE end_time < start_time
