WITH notices AS (
    SELECT patient_id, payer_type, primary_condition, effective_date AS valid_from
    FROM patient_changes SEMI JOIN patients USING (patient_id)
    WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, effective_date ORDER BY change_id DESC) = 1
), versions AS (
    SELECT *
    FROM (SELECT * FROM notices UNION ALL SELECT patient_id, payer_type, primary_condition, NULL FROM patients)
    WINDOW history AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
    QUALIFY valid_from IS NULL
        OR payer_type IS DISTINCT FROM lag(payer_type) OVER history
        OR primary_condition IS DISTINCT FROM lag(primary_condition) OVER history
)
SELECT patient_id, row_number() OVER in_order::INT AS version, payer_type, primary_condition, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
