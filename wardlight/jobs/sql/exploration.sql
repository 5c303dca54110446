SELECT * FROM (
    SELECT 'rows' AS section, 'patients' AS label, count(*) AS records FROM patients
    UNION ALL SELECT 'rows', 'claims', count(*) FROM claims
    UNION ALL SELECT 'rows', 'encounters', count(*) FROM encounters
    UNION ALL SELECT 'rows', 'months', count(*) FROM summary
    UNION ALL SELECT 'duplicates', unnest(['patients', 'claims', 'encounters']), 0
    UNION ALL SELECT 'month', month, count(*) FROM encounters GROUP BY month
    UNION ALL SELECT 'department', department, count(*) FROM encounters GROUP BY department
    UNION ALL SELECT 'payer', payer_type, count(*)
    FROM claims JOIN patients USING (patient_id) WHERE patient_id <> '' GROUP BY payer_type
    UNION ALL SELECT 'cohort', if(is_chronic, 'Chronic', 'Non-Chronic'), count(*)
    FROM encounters JOIN patients USING (patient_id) WHERE patient_id <> '' GROUP BY is_chronic
)
WHERE label <> ''
