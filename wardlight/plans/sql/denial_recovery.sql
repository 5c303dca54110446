SELECT payer_type,
       CASE WHEN x.change_id IS NULL THEN 'unchallenged' WHEN x.voided THEN 'voided'
            WHEN x.approved THEN 'approved' WHEN NOT x.approved THEN 'denied' ELSE 'pending' END AS outcome,
       count(*) AS claims,
       coalesce(sum(c.claim_amount), 0)::DECIMAL(22, 2) AS denied_amount,
       coalesce(sum(x.approved_amount) FILTER (x.approved AND NOT x.voided), 0)::DECIMAL(22, 2) AS recovered
FROM claims c
LEFT JOIN patients p ON p.patient_id = c.patient_id
LEFT JOIN (
    SELECT DISTINCT * FROM claim_changes
    WHERE change_id IN (SELECT max(change_id) FROM claim_changes GROUP BY claim_id)
) x ON x.claim_id = c.claim_id
WHERE NOT c.approved
GROUP BY ALL
