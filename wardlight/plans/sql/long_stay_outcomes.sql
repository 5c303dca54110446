SELECT department, high_los, discharge_disposition, count(*) AS encounters,
       count(*) / sum(count(*)) OVER (PARTITION BY department, high_los) AS share,
       sum(readmitted_30d::INT) / count(readmitted_30d) AS readmit_rate,
       sum(cost_per_encounter)::DOUBLE / count(cost_per_encounter) AS avg_cost
FROM encounters
GROUP BY department, high_los, discharge_disposition
