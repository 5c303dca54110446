WITH by_month AS (
    SELECT encounter_id, patient_id, age_group, gender, payer_type, department, month, length_of_stay, readmitted_30d,
           cost_per_encounter, strftime(admit_date, '%Y') AS year,
           count(DISTINCT patient_id) OVER (PARTITION BY age_group, gender, payer_type, department, month) AS n0
    FROM encounters JOIN patients USING (patient_id)
), by_year AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY n0 < 11, age_group, gender, payer_type, department, year)
              AS n1
    FROM by_month
), levelled AS (
    SELECT *, CASE WHEN n0 >= 11 THEN 0 WHEN n1 >= 11 THEN 1
                   WHEN count(DISTINCT patient_id) OVER (PARTITION BY n0 < 11, n1 < 11, age_group, gender, year) >= 11
                   THEN 2 END AS level
    FROM by_year
)
SELECT sha256('release-1:' || encounter_id) AS encounter_token, sha256('release-1:' || patient_id) AS patient_token,
       level, age_group, gender, if(level < 2, payer_type, NULL) AS payer_type,
       if(level < 2, department, NULL) AS department, if(level = 0, month, year) AS period,
       length_of_stay, readmitted_30d, cost_per_encounter
FROM levelled
WHERE level IS NOT NULL
