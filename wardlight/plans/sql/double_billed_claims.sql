SELECT claim_id, arg_min(claim_id, ingest_seq) OVER service AS original_claim_id,
       patient_id, claim_date, claim_amount, approved_amount, count(*) OVER service AS times_billed
FROM claims
WHERE patient_id IS NOT NULL AND claim_date IS NOT NULL AND claim_amount IS NOT NULL
WINDOW service AS (PARTITION BY patient_id, claim_date, claim_amount, claim_type, diagnosis_code)
QUALIFY claim_id <> original_claim_id
