SELECT patient_id, spend, row_number() OVER ranking AS spend_rank,
       ceil(100 * spend_rank / count(*) OVER ())::INT AS top_percent,
       (sum(spend) OVER ranking)::DECIMAL(22, 2) AS cumulative_spend,
       cumulative_spend::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT patient_id, coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS spend
    FROM patients LEFT JOIN claims USING (patient_id)
    GROUP BY patient_id
)
WINDOW ranking AS (ORDER BY spend DESC, patient_id)
