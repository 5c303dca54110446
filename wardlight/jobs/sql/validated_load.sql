WITH patient_outcomes AS (
    SELECT 'raw_patients' AS table_name, ingest_seq, patient_id AS record_id,
           CASE WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY patient_id) THEN 'duplicate'
                WHEN age IS NULL OR gender IS NULL THEN 'missing_value'
                WHEN age NOT BETWEEN 0 AND 130 THEN 'out_of_range'
                WHEN length(patient_id) > 10 OR length(gender) > 10 OR length(payer_type) > 30
                  OR length(primary_condition) > 50 THEN 'too_long'
                ELSE 'loaded' END AS outcome
    FROM raw_patients
), known AS (
    SELECT record_id FROM patient_outcomes WHERE outcome = 'loaded'
)
SELECT * FROM patient_outcomes
UNION ALL
SELECT 'raw_claims', ingest_seq, claim_id,
       CASE WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY claim_id) THEN 'duplicate'
            WHEN claim_type IS NULL OR claim_amount IS NULL OR claim_date IS NULL THEN 'missing_value'
            WHEN length(patient_id) > 10 OR length(diagnosis_code) > 10 OR length(claim_id) > 12
              OR length(claim_type) > 20 THEN 'too_long'
            WHEN patient_id IS NOT NULL AND patient_id NOT IN (FROM known) THEN 'unknown_patient'
            ELSE 'loaded' END
FROM raw_claims
UNION ALL
SELECT 'raw_encounters', ingest_seq, encounter_id,
       CASE WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY encounter_id) THEN 'duplicate'
            WHEN admit_date IS NULL OR length_of_stay IS NULL THEN 'missing_value'
            WHEN length_of_stay < 0 THEN 'out_of_range'
            WHEN length(patient_id) > 10 OR length(encounter_id) > 12 OR length(discharge_disposition) > 20
              OR length(department) > 50 THEN 'too_long'
            WHEN patient_id IS NOT NULL AND patient_id NOT IN (FROM known) THEN 'unknown_patient'
            ELSE 'loaded' END
FROM raw_encounters
