SELECT age_group, gender,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (is_chronic) AS chronic_patients,
       count(DISTINCT patient_id) FILTER (encounter_id IS NOT NULL) AS patients_seen,
       count(encounter_id) AS encounters,
       coalesce(sum(cost_per_encounter), 0)::DECIMAL(22, 2) AS total_cost,
       total_cost::DOUBLE / count(DISTINCT patient_id) AS cost_per_patient
FROM patients LEFT JOIN encounters USING (patient_id)
GROUP BY age_group, gender
