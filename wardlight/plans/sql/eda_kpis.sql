SELECT round_even(100 * sum(length_of_stay) / count(length_of_stay), 0) / 100 AS avg_los,
       round_even(10000 * sum(readmitted_30d::INT) / count(readmitted_30d), 0) / 100 AS readmission_rate_pct,
       round_even(100 * sum(cost_per_encounter) / count(cost_per_encounter), 0) / 100 AS avg_cost,
       (SELECT round_even(10000 * sum(denial_rate) / count(approved), 0) / 100 FROM claims) AS denial_rate_pct,
       (SELECT round_even(coalesce(sum(claim_amount), 0) / 10000, 0) / 100 FROM claims) AS billed_millions,
       (SELECT round_even(coalesce(sum(approved_amount), 0) / 10000, 0) / 100 FROM claims) AS approved_millions,
       (SELECT round_even(10000 * sum(is_chronic::INT) / count(*), 0) / 100 FROM patients) AS chronic_patient_pct
FROM encounters
