SELECT table_name, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS rule, value AS violations
FROM (
    SELECT 'raw_patients' AS table_name, * FROM (UNPIVOT (
        SELECT count(*) - count(DISTINCT patient_id) AS "patient_id unique",
               count(*) - count(patient_id) AS "patient_id not_null",
               count(*) - count(age) AS "age not_null",
               count(*) - count(gender) AS "gender not_null",
               count(*) FILTER (age NOT BETWEEN 0 AND 130) AS "age range",
               count(*) FILTER (length(patient_id) > 10) AS "patient_id length",
               count(*) FILTER (length(gender) > 10) AS "gender length",
               count(*) FILTER (length(primary_condition) > 50) AS "primary_condition length",
               count(*) FILTER (length(payer_type) > 30) AS "payer_type length"
        FROM raw_patients) ON *)
    UNION ALL
    SELECT 'raw_claims', * FROM (UNPIVOT (
        SELECT count(*) - count(DISTINCT claim_id) AS "claim_id unique",
               count(*) - count(claim_id) AS "claim_id not_null",
               count(*) - count(claim_type) AS "claim_type not_null",
               count(*) - count(claim_amount) AS "claim_amount not_null",
               count(*) - count(claim_date) AS "claim_date not_null",
               count(*) FILTER (length(claim_id) > 12) AS "claim_id length",
               count(*) FILTER (length(patient_id) > 10) AS "patient_id length",
               count(*) FILTER (length(claim_type) > 20) AS "claim_type length",
               count(*) FILTER (length(diagnosis_code) > 10) AS "diagnosis_code length"
        FROM raw_claims) ON *)
    UNION ALL
    SELECT 'raw_encounters', * FROM (UNPIVOT (
        SELECT count(*) - count(DISTINCT encounter_id) AS "encounter_id unique",
               count(*) - count(encounter_id) AS "encounter_id not_null",
               count(*) - count(admit_date) AS "admit_date not_null",
               count(*) - count(length_of_stay) AS "length_of_stay not_null",
               count(*) FILTER (length_of_stay < 0) AS "length_of_stay range",
               count(*) FILTER (length(encounter_id) > 12) AS "encounter_id length",
               count(*) FILTER (length(patient_id) > 10) AS "patient_id length",
               count(*) FILTER (length(discharge_disposition) > 20) AS "discharge_disposition length",
               count(*) FILTER (length(department) > 50) AS "department length"
        FROM raw_encounters) ON *)
)
