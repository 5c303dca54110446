SELECT claim_id, c.patient_id, claim_date, p.payer_type AS first_payer,
       if(change_id IS NULL, p.payer_type, n.payer_type) AS payer_at_service, change_id
FROM claims c
LEFT JOIN patients p ON p.patient_id = c.patient_id
LEFT JOIN patient_changes n ON n.patient_id = p.patient_id AND effective_date <= claim_date
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY effective_date DESC, change_id DESC) = 1
