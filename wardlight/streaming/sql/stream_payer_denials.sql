SELECT period_start, payer_type, count(*) AS submissions, count(approved) AS decided,
       count(*) FILTER (NOT approved) AS denied, 100 * denied / nullif(decided, 0) AS denial_rate_pct,
       denial_rate_pct > 5 AS above_target
FROM (SELECT patient_id, approved, received_at::DATE - unnest(range(7))::INT AS period_start FROM raw_claims)
LEFT JOIN patients USING (patient_id)
GROUP BY period_start, payer_type
