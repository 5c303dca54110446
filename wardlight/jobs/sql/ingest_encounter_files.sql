WITH split AS (
    SELECT *,
           [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM encounter_file_lines
), with_header AS (
    SELECT line_id, f, first(f) OVER in_file AS names
    FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY line_text <> '' AND line_text <> first(line_text) OVER in_file AND len(f) = len(names)
), texts AS (
    SELECT line_id,
           f[list_position(names, 'encounter_id')] AS encounter_id,
           f[list_position(names, 'patient_id')] AS patient_id,
           f[list_position(names, 'admit_date')] AS admitted,
           f[list_position(names, 'length_of_stay')] AS stay,
           if(list_contains(names, 'readmitted_30d'), f[list_position(names, 'readmitted_30d')], 'false') AS flag,
           f[list_position(names, 'discharge_disposition')] AS discharge_disposition,
           f[list_position(names, 'department')] AS department,
           f[list_position(names, 'cost_per_encounter')] AS cost
    FROM with_header
)
SELECT line_id, encounter_id, patient_id, try_cast(admitted AS DATE) AS admit_date,
       try_cast(stay AS INT) AS length_of_stay, try_cast(flag AS BOOLEAN) AS readmitted_30d,
       discharge_disposition, department, try_cast(cost AS DECIMAL(12, 2)) AS cost_per_encounter,
       TIMESTAMP '2025-04-01 06:30:00' AS created_at
FROM texts
WHERE admitted IS NOT DISTINCT FROM left(admit_date::VARCHAR, 10)
  AND (stay IS NULL OR regexp_full_match(stay, '[-+]?[0-9]+') AND length_of_stay IS NOT NULL)
  AND coalesce(lower(flag) IN ('true', 'false'), true)
  AND coalesce(regexp_full_match(cost, '-?[0-9]{1,10}(\.[0-9]{1,2})?'), true)
