SELECT strftime(effective_date, '%Y-%m') AS month, from_payer, to_payer, count(*) AS switches
FROM (
    SELECT effective_date, n.payer_type AS to_payer,
           lag(n.payer_type, 1, p.payer_type) OVER (PARTITION BY patient_id ORDER BY effective_date) AS from_payer
    FROM (SELECT DISTINCT * FROM patient_changes) n JOIN patients p USING (patient_id)
    WHERE effective_date IS NOT NULL
      AND change_id IN (SELECT max(change_id) FROM patient_changes GROUP BY patient_id, effective_date)
)
WHERE from_payer IS DISTINCT FROM to_payer
GROUP BY ALL
