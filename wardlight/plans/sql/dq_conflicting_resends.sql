WITH deliveries AS (
    SELECT 'raw_patients' AS table_name, patient_id AS record_id,
           ['age', 'gender', 'primary_condition', 'payer_type', 'enrollment_date'] AS names,
           [age::VARCHAR, gender, primary_condition, payer_type, enrollment_date::VARCHAR] AS cells
    FROM raw_patients
    UNION ALL
    SELECT 'raw_claims', claim_id,
           ['patient_id', 'claim_type', 'claim_amount', 'approved_amount', 'approved', 'claim_date', 'diagnosis_code'],
           [patient_id, claim_type, claim_amount::VARCHAR, approved_amount::VARCHAR, approved::VARCHAR,
            claim_date::VARCHAR, diagnosis_code]
    FROM raw_claims
    UNION ALL
    SELECT 'raw_encounters', encounter_id,
           ['patient_id', 'admit_date', 'length_of_stay', 'readmitted_30d', 'discharge_disposition', 'department',
            'cost_per_encounter'],
           [patient_id, admit_date::VARCHAR, length_of_stay::VARCHAR, readmitted_30d::VARCHAR, discharge_disposition,
            department, cost_per_encounter::VARCHAR]
    FROM raw_encounters
), changed AS (
    SELECT table_name, record_id, name
    FROM (SELECT table_name, record_id, unnest(names) AS name, unnest(cells) AS cell FROM deliveries)
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
)
SELECT table_name, record_id, count(*) AS copies, count(DISTINCT cells) AS versions,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM changed c
        WHERE c.table_name = d.table_name AND c.record_id = d.record_id) AS changed_columns
FROM deliveries d
GROUP BY table_name, record_id
HAVING count(*) > 1
