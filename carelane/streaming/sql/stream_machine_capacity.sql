-- uses: fact_rt_machine_capacity
SELECT * FROM fact_rt_machine_capacity
