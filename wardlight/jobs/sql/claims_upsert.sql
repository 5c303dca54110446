WITH deciding AS (
    SELECT * FROM claim_changes QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY change_id DESC) = 1
)
SELECT claim_id, patient_id, claim_type, claim_amount, approved_amount, approved, claim_date, diagnosis_code,
       strftime(claim_date, '%Y-%m') AS month, (NOT approved)::INT AS denial_rate, approved_amount AS net_amount,
       change_id AS last_change_id
FROM (
    SELECT * FROM claims ANTI JOIN deciding USING (claim_id)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE NOT voided
)
