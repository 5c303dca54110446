SELECT * FROM (
    SELECT 'dim_patients' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM patients) ON * INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'fact_claims', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM claims) ON *)
    UNION ALL
    SELECT 'fact_encounters', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM encounters) ON *)
)
WHERE null_count > 0
