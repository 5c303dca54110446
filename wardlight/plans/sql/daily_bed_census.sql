WITH beds AS (
    SELECT department, admit_date, admit_date + length_of_stay AS discharge_date
    FROM encounters
    WHERE admit_date IS NOT NULL AND length_of_stay >= 0
), calendar AS (
    SELECT unnest(generate_series(min(admit_date), max(admit_date), INTERVAL 1 DAY))::DATE AS census_date FROM beds
)
SELECT department, census_date,
       count(*) FILTER (admit_date = census_date) AS admissions,
       count(*) FILTER (discharge_date = census_date) AS discharges,
       count(*) FILTER (admit_date <= census_date AND census_date < discharge_date) AS occupied
FROM beds, calendar
GROUP BY department, census_date
