WITH split AS (
    SELECT file_name, line_text,
           [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM claim_file_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'claim_id,')
), judged AS (
    SELECT file_name, line_text,
           len(f) = 8
           AND coalesce(regexp_full_match(f[4], '-?[0-9]{1,10}(\.[0-9]{1,2})?'), true)
           AND coalesce(regexp_full_match(f[5], '-?[0-9]{1,10}(\.[0-9]{1,2})?'), true)
           AND coalesce(lower(f[6]) IN ('true', 'false'), true)
           AND f[7] IS NOT DISTINCT FROM left(try_cast(f[7] AS DATE)::VARCHAR, 10) AS accepted,
           if(accepted, f, NULL) AS v
    FROM split
)
SELECT file_name, accepted, v[1] AS claim_id, v[2] AS patient_id, v[3] AS claim_type,
       v[4]::DECIMAL(12, 2) AS claim_amount, v[5]::DECIMAL(12, 2) AS approved_amount, v[6]::BOOLEAN AS approved,
       v[7]::DATE AS claim_date, v[8] AS diagnosis_code, if(accepted, NULL, line_text) AS rejected_line
FROM judged
