SELECT department, count(*) AS encounters, count(*) FILTER (readmitted_30d) AS observed,
       fsum(stratum_rate) AS expected, observed / nullif(expected, 0) AS ratio
FROM (
    SELECT department, readmitted_30d, avg(readmitted_30d::INT) OVER (PARTITION BY age_group, is_chronic) AS stratum_rate
    FROM encounters JOIN patients USING (patient_id)
    WHERE readmitted_30d IS NOT NULL
)
GROUP BY department
