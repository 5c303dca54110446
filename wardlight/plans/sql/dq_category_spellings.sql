SELECT table_name, column_name, spelling, count(*) AS row_count,
       first_value(spelling) OVER (
           PARTITION BY column_name, lower(trim(regexp_replace(spelling, '[\t\n\r \x{00A0}]+', ' ', 'g'), ' '))
           ORDER BY count(*) DESC, spelling
       ) AS usual
FROM (
    SELECT 'raw_patients' AS table_name, 'gender' AS column_name, gender AS spelling FROM raw_patients
    UNION ALL SELECT 'raw_patients', 'primary_condition', primary_condition FROM raw_patients
    UNION ALL SELECT 'raw_patients', 'payer_type', payer_type FROM raw_patients
    UNION ALL SELECT 'raw_claims', 'claim_type', claim_type FROM raw_claims
    UNION ALL SELECT 'raw_claims', 'diagnosis_code', diagnosis_code FROM raw_claims
    UNION ALL SELECT 'raw_encounters', 'discharge_disposition', discharge_disposition FROM raw_encounters
    UNION ALL SELECT 'raw_encounters', 'department', department FROM raw_encounters
)
WHERE spelling IS NOT NULL
GROUP BY table_name, column_name, spelling
QUALIFY spelling <> usual
