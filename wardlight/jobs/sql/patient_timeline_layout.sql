SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY event_date NULLS LAST, kind DESC, ingest_seq) AS event_no,
       kind, record_id, event_date, amount
FROM (
    SELECT patient_id, 'claim' AS kind, claim_id AS record_id, claim_date AS event_date, claim_amount AS amount,
           ingest_seq
    FROM claims
    UNION ALL
    SELECT patient_id, 'encounter', encounter_id, admit_date, cost_per_encounter, ingest_seq FROM encounters
)
WHERE patient_id IS NOT NULL
