SELECT claim_id, c.patient_id, p.patient_id IS NOT NULL AS patient_known, payer_type, month, claim_type,
       claim_amount, approved_amount, approved, (claim_amount - approved_amount)::DECIMAL(22, 2) AS revenue_gap
FROM claims c LEFT JOIN patients p ON c.patient_id = p.patient_id
