SELECT *, row_number() OVER (ORDER BY avg_cost DESC NULLS LAST, department)::INT AS sort_rank
FROM (
    SELECT department,
           sum(length_of_stay) / count(length_of_stay) AS avg_los,
           100 * sum(cost_per_encounter) / (100 * count(cost_per_encounter)) AS avg_cost,
           sum(readmitted_30d::INT) / count(readmitted_30d) AS readmit_rate
    FROM encounters
    WHERE department IS NOT NULL
    GROUP BY department
)
