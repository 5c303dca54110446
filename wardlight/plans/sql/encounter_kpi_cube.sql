SELECT grouping(month, department, payer_type)::INT AS rolled_up, month, department, payer_type,
       count(*) AS encounters,
       count(DISTINCT patient_id) AS unique_patients,
       sum(length_of_stay) / count(length_of_stay) AS avg_los,
       sum(cost_per_encounter)::DECIMAL(22, 2) AS total_cost,
       100 * sum(readmitted_30d::INT) / count(readmitted_30d) AS readmission_rate_pct
FROM encounters LEFT JOIN patients USING (patient_id)
GROUP BY CUBE (month, department, payer_type)
HAVING count(*) > 0
