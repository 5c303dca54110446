SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       count(copies) AS distinct_ids,
       total_rows - distinct_ids AS duplicate_rows,
       count(*) FILTER (copies > 1) AS repeated_ids
FROM (VALUES ('raw_patients'), ('raw_claims'), ('raw_encounters')) extracts (table_name)
LEFT JOIN (
    SELECT 'raw_patients' AS table_name, count(*) AS copies FROM raw_patients GROUP BY patient_id
    UNION ALL SELECT 'raw_claims', count(*) FROM raw_claims GROUP BY claim_id
    UNION ALL SELECT 'raw_encounters', count(*) FROM raw_encounters GROUP BY encounter_id
) USING (table_name)
GROUP BY table_name
