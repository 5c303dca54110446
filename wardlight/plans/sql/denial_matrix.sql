SELECT payer_type, count(*) AS decided_claims,
       100 * sum(denial_rate) FILTER (kind = 'Inpatient') / count_if(kind = 'Inpatient') AS inpatient_pct,
       100 * sum(denial_rate) FILTER (kind = 'Outpatient') / count_if(kind = 'Outpatient') AS outpatient_pct,
       100 * sum(denial_rate) FILTER (kind = 'ER') / count_if(kind = 'ER') AS er_pct,
       100 * sum(denial_rate) FILTER (kind = 'Pharmacy') / count_if(kind = 'Pharmacy') AS pharmacy_pct,
       100 * sum(denial_rate) FILTER (kind = 'Lab') / count_if(kind = 'Lab') AS lab_pct,
       100 * sum(denial_rate) FILTER (kind = 'other') / count_if(kind = 'other') AS other_pct,
       100 * sum(denial_rate) / count(*) AS overall_pct
FROM (
    SELECT *, if(claim_type IN ('Inpatient', 'Outpatient', 'ER', 'Pharmacy', 'Lab'), claim_type, 'other') AS kind
    FROM claims
    WHERE approved IS NOT NULL
) LEFT JOIN patients USING (patient_id)
GROUP BY payer_type
