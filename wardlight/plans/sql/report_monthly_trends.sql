SELECT row_number() OVER (ORDER BY month)::INT AS line_no, month,
       total_encounters AS encounters, total_claims AS claims, avg_los, readmission_count AS readmissions,
       round_even(10000 * readmission_count / nullif(total_encounters, 0), 0) / 100 AS readmit_rate_pct,
       total_billed, total_approved,
       round_even(10000 * denial_count / nullif(total_claims, 0), 0) / 100 AS denial_rate_pct
FROM summary
