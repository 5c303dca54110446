SELECT encounter_id, patient_id, department, admit_date, discharge_date, cost_per_encounter
FROM stays s
WHERE NOT EXISTS (
    SELECT 1 FROM claims c WHERE c.patient_id = s.patient_id AND claim_date BETWEEN admit_date AND discharge_date
)
