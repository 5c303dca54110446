WITH held AS (
    SELECT patient_id, diagnosis_code AS code, count(*) OVER (PARTITION BY diagnosis_code) AS holders
    FROM claims
    WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL
    GROUP BY patient_id, diagnosis_code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, a.holders AS patients_a, b.holders AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 5
