SELECT diagnosis_code,
       count(*) AS claim_count,
       round(100 * sum(claim_amount) / count(claim_amount)) / 100 AS avg_amount,
       row_number() OVER (ORDER BY count(*) DESC, diagnosis_code NULLS LAST)::INT AS sort_rank
FROM claims
GROUP BY diagnosis_code
QUALIFY sort_rank <= 10
