WITH dated AS (
    SELECT month, coalesce(claim_amount, 0) AS amount,
           greatest(received_at::DATE - date_trunc('month', claim_date)::DATE, 0) AS lag,
           greatest((SELECT max(received_at)::DATE FROM claims) - date_trunc('month', claim_date)::DATE, 0) AS age
    FROM claims WHERE claim_date IS NOT NULL
), steps AS (
    SELECT step, sum(amount) FILTER (lag < step) AS earlier, sum(amount) FILTER (lag <= step) AS later
    FROM (SELECT DISTINCT lag AS step FROM dated) JOIN dated ON age >= step
    GROUP BY step
), months AS (
    SELECT month, age::INT AS age_days, sum(amount)::DECIMAL(22, 2) AS billed FROM dated GROUP BY ALL
)
SELECT month, age_days, billed, coalesce(product(later / earlier), 1) AS growth_factor,
       billed * growth_factor AS estimated_final
FROM months LEFT JOIN steps ON step > age_days AND earlier > 0 AND later > 0
GROUP BY month, age_days, billed
