SELECT month, total_encounters, hundredths / 100 AS avg_los,
       round(sum(hundredths) OVER recent / count(*) OVER recent) / 100 AS rolling_avg_los
FROM (
    SELECT month, total_encounters, coalesce(round(100 * sum(length_of_stay) / count(length_of_stay)), 0) AS hundredths
    FROM summary LEFT JOIN encounters USING (month)
    GROUP BY month, total_encounters
)
WINDOW recent AS (ORDER BY month ROWS 2 PRECEDING)
