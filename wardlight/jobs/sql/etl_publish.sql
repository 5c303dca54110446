-- With no database configured.
SELECT 'dim_patients' AS table_name, 'csv' AS backend, count(*) AS row_count FROM patients
UNION ALL SELECT 'fact_claims', 'csv', count(*) FROM claims
UNION ALL SELECT 'fact_encounters', 'csv', count(*) FROM encounters
UNION ALL SELECT 'kpi_monthly_summary', 'csv', count(*) FROM summary
