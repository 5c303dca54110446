WITH deliveries (delivery, until) AS (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP 'infinity')
), records AS (
    (SELECT delivery, claim_id, claim_date AS dated, claim_amount, approved_amount, approved
     FROM raw_claims JOIN deliveries ON received_at < until
     QUALIFY row_number() OVER (PARTITION BY delivery, claim_id ORDER BY ingest_seq) = 1)
    UNION ALL BY NAME
    (SELECT delivery, encounter_id, admit_date AS dated, readmitted_30d, length_of_stay
     FROM raw_encounters JOIN deliveries ON received_at < until
     QUALIFY row_number() OVER (PARTITION BY delivery, encounter_id ORDER BY ingest_seq) = 1)
)
SELECT delivery, strftime(dated, '%Y-%m') AS month, count(claim_id) AS total_claims,
       coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS total_billed,
       coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved,
       count(*) FILTER (NOT approved) AS denial_count, count(encounter_id) AS total_encounters,
       count(*) FILTER (readmitted_30d) AS readmission_count,
       coalesce(sum(length_of_stay) / count(length_of_stay), 0) AS avg_los
FROM records
WHERE dated IS NOT NULL
GROUP BY ALL
