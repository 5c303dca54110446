SELECT *, total_billed / 1e6 AS billed_millions, total_approved / 1e6 AS approved_millions,
       row_number() OVER (ORDER BY total_billed DESC, payer_type)::INT AS sort_rank
FROM (
    SELECT payer_type,
           count(*) AS total_claims,
           coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS total_billed,
           coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved,
           100 * sum(denial_rate) / count(approved) AS denial_rate
    FROM claims JOIN patients USING (patient_id)
    WHERE payer_type IS NOT NULL
    GROUP BY payer_type
)
