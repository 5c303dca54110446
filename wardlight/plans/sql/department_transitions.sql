SELECT from_department, to_department, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_department) AS share, sum(gap) / count(*) AS avg_gap_days
FROM (
    SELECT lag(department) OVER history AS from_department, department AS to_department,
           admit_date - lag(admit_date) OVER history AS gap
    FROM encounters
    WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL AND department IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_date, ingest_seq)
)
WHERE from_department IS NOT NULL
GROUP BY from_department, to_department
