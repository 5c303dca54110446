WITH starts AS (
    SELECT DISTINCT patient_id, admit_date AS start_date
    FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays earlier
        WHERE earlier.patient_id = s.patient_id AND earlier.admit_date < s.admit_date
          AND s.admit_date - earlier.discharge_date <= 30
    )
)
SELECT s.patient_id, start_date, max(discharge_date) AS end_date, count(*) AS stays,
       coalesce(sum(cost_per_encounter), 0)::DECIMAL(22, 2) AS total_cost
FROM stays s ASOF JOIN starts ON s.patient_id = starts.patient_id AND s.admit_date >= start_date
GROUP BY s.patient_id, start_date
