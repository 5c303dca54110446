SELECT *, (sum(billed) OVER (PARTITION BY month ORDER BY lag_months))::DECIMAL(22, 2) AS cumulative_billed,
       cumulative_billed::DOUBLE / nullif(sum(billed) OVER (PARTITION BY month), 0)::DOUBLE AS completion
FROM (
    SELECT month, greatest(date_diff('month', claim_date, received_at::DATE), 0)::INT AS lag_months,
           count(*) AS claims, coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS billed
    FROM claims
    WHERE claim_date IS NOT NULL
    GROUP BY ALL
)
