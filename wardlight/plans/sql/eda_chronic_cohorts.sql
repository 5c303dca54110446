SELECT if(patients.is_chronic, 'Chronic', 'Non-Chronic') AS is_chronic,
       count(*) AS encounters,
       sum(length_of_stay) / count(length_of_stay) AS avg_los,
       sum(readmitted_30d::INT) / count(readmitted_30d) AS readmit_rate,
       sum(cost_per_encounter)::DOUBLE / count(cost_per_encounter) AS avg_cost
FROM encounters JOIN patients USING (patient_id)
GROUP BY patients.is_chronic
