SELECT *, CASE WHEN kind = 'table' AND row_count > 0 THEN TIMESTAMP '2025-04-01 06:30:00' END AS loaded_at
FROM (
    SELECT 'dim_patients' AS object_name, 'table' AS kind, count(*) AS row_count FROM patients
    UNION ALL SELECT 'fact_claims', 'table', count(*) FROM claims
    UNION ALL SELECT 'fact_encounters', 'table', count(*) FROM encounters
    UNION ALL SELECT 'kpi_monthly_summary', 'table', count(*) FROM summary
    UNION ALL SELECT 'vw_denial_trend', 'view', count(*) FROM summary
    UNION ALL SELECT 'vw_readmission_by_dept', 'view', count(DISTINCT [department]) FROM encounters
    UNION ALL SELECT 'vw_engagement_by_payer', 'view', count(DISTINCT [payer_type])
    FROM encounters JOIN patients USING (patient_id)
    UNION ALL SELECT 'vw_high_cost_encounters', 'view', count(*)
    FROM encounters JOIN patients USING (patient_id)
    WHERE cost_per_encounter > (SELECT quantile_cont(cost_per_encounter::DOUBLE, 0.9)::DECIMAL(18, 3) FROM encounters)
)
