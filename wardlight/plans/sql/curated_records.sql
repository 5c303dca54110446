WITH patients AS (
    SELECT *,
           CASE WHEN age < 1 THEN NULL WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45'
                WHEN age <= 60 THEN '46-60' WHEN age <= 75 THEN '61-75' WHEN age <= 120 THEN '75+' END AS age_group,
           coalesce(primary_condition IN ('Diabetes', 'Hypertension', 'CHF', 'COPD'), false) AS is_chronic
    FROM raw_patients
    WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_patients GROUP BY patient_id)
), claims AS (
    SELECT *, strftime(claim_date, '%Y-%m') AS month, (NOT approved)::INT AS denial_rate,
           approved_amount AS net_amount
    FROM raw_claims
    WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_claims GROUP BY claim_id)
), encounters AS (
    SELECT *, strftime(admit_date, '%Y-%m') AS month, coalesce(length_of_stay >= 7, false) AS high_los
    FROM raw_encounters
    WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_encounters GROUP BY encounter_id)
), stays AS (
    SELECT *, admit_date + length_of_stay AS discharge_date
    FROM encounters
    WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL AND length_of_stay >= 0
), summary AS (
    SELECT month,
           coalesce(c.n, 0) AS total_claims,
           coalesce(billed, 0)::DECIMAL(22, 2) AS total_billed,
           coalesce(allowed, 0)::DECIMAL(22, 2) AS total_approved,
           coalesce(denied, 0) AS denial_count,
           coalesce(e.n, 0) AS total_encounters,
           coalesce(stay, 0) AS avg_los,
           coalesce(returned, 0) AS readmission_count,
           coalesce(cost, 0) AS avg_cost_per_encounter,
           round_even(10000 * returned / e.n, 0) / 10000 AS readmission_rate,
           round_even(10000 * denied / c.n, 0) / 10000 AS denial_rate_pct
    FROM (
        SELECT month, count(*) AS n, sum(claim_amount) AS billed, sum(approved_amount) AS allowed,
               count(*) FILTER (NOT approved) AS denied
        FROM claims GROUP BY month
    ) c FULL JOIN (
        SELECT month, count(*) AS n, sum(length_of_stay) / count(length_of_stay) AS stay,
               sum(cost_per_encounter)::DOUBLE / count(cost_per_encounter) AS cost,
               count(*) FILTER (readmitted_30d) AS returned
        FROM encounters GROUP BY month
    ) e USING (month)
    WHERE month IS NOT NULL
)
