SELECT table_name, row_count, flagged, amount::DECIMAL(22, 2) AS amount
FROM (
    SELECT 'dim_patients' AS table_name, count(*) AS row_count, count(*) FILTER (is_chronic) AS flagged, NULL AS amount
    FROM patients
    UNION ALL
    SELECT 'fact_claims', count(*), count(*) FILTER (NOT approved), coalesce(sum(claim_amount), 0) FROM claims
    UNION ALL
    SELECT 'fact_encounters', count(*), count(*) FILTER (high_los), coalesce(sum(cost_per_encounter), 0) FROM encounters
    UNION ALL
    SELECT 'kpi_monthly_summary', (SELECT count(*) FROM summary), count(*) FILTER (NOT approved),
           coalesce(sum(claim_amount), 0)
    FROM claims WHERE claim_date IS NOT NULL
)
