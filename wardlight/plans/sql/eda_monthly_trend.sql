SELECT month,
       count(*) AS encounters,
       sum(length_of_stay) / count(length_of_stay) AS avg_los,
       sum(readmitted_30d::INT) / count(readmitted_30d) AS readmit_rate,
       100 * readmit_rate AS readmit_rate_pct,
       15::DOUBLE AS benchmark_pct
FROM encounters
WHERE month IS NOT NULL
GROUP BY month
