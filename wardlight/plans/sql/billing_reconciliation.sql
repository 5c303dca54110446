SELECT patient_id, month, coalesce(c.n, 0) AS claims, coalesce(e.n, 0) AS encounters,
       coalesce(c.amount, 0)::DECIMAL(22, 2) AS total_approved,
       coalesce(e.amount, 0)::DECIMAL(22, 2) AS total_cost,
       (total_approved - total_cost)::DECIMAL(22, 2) AS margin,
       CASE WHEN e.n IS NULL THEN 'claims_only' WHEN c.n IS NULL THEN 'encounters_only' ELSE 'both' END AS status
FROM (SELECT patient_id, month, count(*) AS n, sum(approved_amount) AS amount FROM claims GROUP BY ALL) c
FULL JOIN (SELECT patient_id, month, count(*) AS n, sum(cost_per_encounter) AS amount FROM encounters GROUP BY ALL) e
USING (patient_id, month)
WHERE patient_id IS NOT NULL AND month IS NOT NULL
