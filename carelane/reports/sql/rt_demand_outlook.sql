-- uses: fact_predicted_rt_demand rt_episode_treatments fact_rt_machine_capacity
SELECT outlook_date,
    (SELECT count(*) FROM fact_predicted_rt_demand WHERE first_clinic_date::date = outlook_date)
        AS expected_clinics,
    (SELECT count(*) FROM rt_episode_treatments
        WHERE has_completed = 0 AND next_treatment_date::date = outlook_date) AS booked_starts,
    (SELECT count(*) FROM fact_rt_machine_capacity WHERE appt_date = outlook_date) AS machines_open,
    (SELECT ifnull(sum(greatest(net_capacity_minutes - ifnull(demand_minutes, 0), 0)), 0)
        FROM fact_rt_machine_capacity WHERE appt_date = outlook_date) AS spare_minutes
FROM (SELECT date '2025-06-27' + n::int AS outlook_date FROM range(31) t (n))
