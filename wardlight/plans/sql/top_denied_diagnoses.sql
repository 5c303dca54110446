SELECT payer_type, month,
       row_number() OVER (PARTITION BY payer_type, month ORDER BY denied_amount DESC, diagnosis_code)::INT AS sort_rank,
       diagnosis_code, denied_claims, denied_amount
FROM (
    SELECT payer_type, month, diagnosis_code, count(*) AS denied_claims,
           coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS denied_amount
    FROM claims JOIN patients USING (patient_id)
    WHERE NOT approved AND month IS NOT NULL AND diagnosis_code IS NOT NULL AND payer_type IS NOT NULL
    GROUP BY ALL
)
QUALIFY sort_rank <= 5
