SELECT cohort_month, date_diff('month', enrollment_date, admit_date)::INT AS months_since, cohort_size,
       count(DISTINCT patient_id) AS active_patients, active_patients / cohort_size AS active_share
FROM (
    SELECT patient_id, enrollment_date, strftime(enrollment_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM patients
) JOIN encounters USING (patient_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
