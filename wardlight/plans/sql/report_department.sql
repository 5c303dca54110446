SELECT department,
       count(*) AS total_encounters,
       round_even(100 * sum(length_of_stay) / count(length_of_stay), 0) / 100 AS avg_los,
       round_even(100 * sum(readmitted_30d::INT) / count(readmitted_30d), 0) AS readmission_rate,
       round_even(100 * sum(cost_per_encounter) / count(cost_per_encounter), 0) / 100 AS avg_cost,
       coalesce(sum(cost_per_encounter), 0)::DECIMAL(22, 2) AS total_cost,
       row_number() OVER (ORDER BY count(*) DESC, department)::INT AS sort_rank
FROM encounters
WHERE department IS NOT NULL
GROUP BY department
