WITH calendar AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(claim_date)), max(claim_date), INTERVAL 1 MONTH)),
                    '%Y-%m') AS month
    FROM claims
)
SELECT month, payer_type, count(DISTINCT patient_id) AS members, count(claim_id) AS claims,
       coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved,
       total_approved::DOUBLE / members AS cost_per_member
FROM calendar
JOIN patients ON strftime(enrollment_date, '%Y-%m') <= month
LEFT JOIN claims USING (patient_id, month)
GROUP BY month, payer_type
