SELECT table_name, month, category, count(*) AS row_count, min(dated) AS first_date, max(dated) AS last_date,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT 'fact_claims' AS table_name, month, claim_type AS category, claim_date AS dated, claim_amount AS amount
    FROM claims
    UNION ALL
    SELECT 'fact_encounters', month, department, admit_date, cost_per_encounter FROM encounters
)
GROUP BY ALL
