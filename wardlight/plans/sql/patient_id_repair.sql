SELECT patient_id, standard_id, coalesce(standard_id IN (SELECT patient_id FROM raw_patients), false) AS resolves,
       claim_count AS claims, encounter_count AS encounters
FROM (
    SELECT patient_id,
           count(claim_id) AS claim_count,
           count(encounter_id) AS encounter_count,
           ltrim(trim(patient_id, ' Pp'), '0') AS digits,
           CASE WHEN regexp_full_match(patient_id, ' *[Pp]?[0-9]+ *')
                THEN 'P' || lpad(digits, greatest(5, length(digits))::INT, '0') END AS standard_id
    FROM (SELECT patient_id, claim_id FROM claims UNION ALL BY NAME SELECT patient_id, encounter_id FROM encounters)
    WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM raw_patients)
    GROUP BY patient_id
)
