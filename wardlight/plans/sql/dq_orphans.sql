SELECT * FROM (
    SELECT 'fact_claims' AS table_name, claim_id AS record_id, patient_id FROM claims
    UNION ALL
    SELECT 'fact_encounters', encounter_id, patient_id FROM encounters
)
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM raw_patients)
