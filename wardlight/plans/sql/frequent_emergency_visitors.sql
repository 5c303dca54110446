SELECT patient_id, min(admit_date) FILTER (recent >= 4) AS first_reached, max(recent) AS peak_visits,
       first(admit_date ORDER BY recent DESC, admit_date) AS peak_date, count(*) AS total_visits
FROM (
    SELECT patient_id, admit_date,
           count(*) OVER (PARTITION BY patient_id ORDER BY admit_date RANGE INTERVAL 89 DAYS PRECEDING) AS recent
    FROM encounters
    WHERE department = 'Emergency' AND patient_id IS NOT NULL AND admit_date IS NOT NULL
)
GROUP BY patient_id
HAVING max(recent) >= 4
