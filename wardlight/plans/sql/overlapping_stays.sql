SELECT *, (least(discharge_date, occupied_until) - admit_date)::INT AS overlap_days
FROM (
    SELECT encounter_id, patient_id, admit_date, discharge_date,
           max(discharge_date) OVER (
               PARTITION BY patient_id ORDER BY admit_date, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS occupied_until
    FROM stays
)
WHERE admit_date < occupied_until
