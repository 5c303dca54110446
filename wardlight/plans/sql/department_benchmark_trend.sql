WITH RECURSIVE months AS (
    SELECT department, month, date_trunc('month', min(admit_date)) AS first_day,
           round_even(100 * sum(length_of_stay) / count(length_of_stay), 0) AS stay,
           round_even(10000 * sum(readmitted_30d::INT) / count(readmitted_30d), 0) AS rate
    FROM encounters
    WHERE department IS NOT NULL AND month IS NOT NULL
    GROUP BY department, month
), runs AS (
    SELECT department, first_day, 1 AS streak FROM months WHERE rate > 1500
    UNION ALL
    SELECT m.department, m.first_day, streak + 1
    FROM runs r JOIN months m ON m.department = r.department AND m.first_day = r.first_day + INTERVAL 1 MONTH
    WHERE m.rate > 1500
)
SELECT m.department, m.month, m.stay / 100 AS avg_los, m.rate / 100 AS readmission_rate_pct,
       m.stay > 450 AS los_high, m.rate > 1500 AS readmission_high, (m.rate - earlier.rate) / 100 AS rate_change,
       (SELECT coalesce(max(streak), 0) FROM runs r
        WHERE r.department = m.department AND r.first_day = m.first_day) AS high_streak
FROM months m
LEFT JOIN months earlier ON earlier.department = m.department AND earlier.first_day + INTERVAL 1 MONTH = m.first_day
