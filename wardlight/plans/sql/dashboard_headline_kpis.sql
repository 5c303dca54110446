SELECT round(10000 * sum(readmitted_30d::INT) / count(readmitted_30d)) / 100 AS readmission_rate_pct,
       round(100 * sum(length_of_stay) / count(length_of_stay)) / 100 AS avg_los,
       round(100 * sum(cost_per_encounter) / count(cost_per_encounter)) / 100 AS avg_cost,
       (SELECT round(10000 * sum(denial_rate) / count(*)) / 100 FROM claims) AS denial_rate_pct
FROM encounters
