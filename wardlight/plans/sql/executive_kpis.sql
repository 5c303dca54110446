SELECT (SELECT count(*) FROM patients) AS total_patients,
       count(*) AS total_encounters,
       (SELECT count(*) FROM claims) AS total_claims,
       round_even(100 * sum(length_of_stay) / count(length_of_stay), 0) / 100 AS avg_los,
       round_even(10000 * sum(readmitted_30d::INT) / count(readmitted_30d), 0) / 100 AS readmission_rate,
       round_even(100 * sum(cost_per_encounter) / count(cost_per_encounter), 0) / 100 AS avg_cost_encounter,
       (SELECT coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) FROM claims) AS total_billed,
       (SELECT coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) FROM claims) AS total_approved,
       (SELECT round_even(10000 * sum(denial_rate) / count(approved), 0) / 100 FROM claims) AS denial_rate,
       (SELECT round_even(10000 * sum(is_chronic::INT) / count(*), 0) / 100 FROM patients) AS chronic_patient_pct
FROM encounters
