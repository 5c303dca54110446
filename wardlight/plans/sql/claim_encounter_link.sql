SELECT claim_id, c.patient_id, claim_date, encounter_id, admit_date, department
FROM claims c LEFT JOIN stays s ON s.patient_id = c.patient_id AND claim_date BETWEEN admit_date AND discharge_date
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY admit_date DESC, s.ingest_seq) = 1
