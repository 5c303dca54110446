WITH versions AS (
    SELECT *, received_at::DATE AS stamp FROM raw_claims
    UNION ALL BY NAME
    SELECT *, changed_at::DATE AS stamp FROM claim_changes
), snapshots AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(stamp)), max(stamp), INTERVAL 1 MONTH))::DATE)
           AS snapshot_date
    FROM versions
), books AS (
    SELECT *, snapshot_date - claim_date AS days_open
    FROM snapshots JOIN versions ON stamp <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, claim_id ORDER BY change_id DESC NULLS LAST, ingest_seq) = 1
)
SELECT snapshot_date, payer_type, if(approved IS NULL, 'pending', 'denied') AS status,
       CASE WHEN days_open <= 30 THEN '0-30' WHEN days_open <= 60 THEN '31-60' WHEN days_open <= 90 THEN '61-90'
            WHEN days_open > 90 THEN '91+' END AS age_band,
       count(*) AS claims, coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS open_amount
FROM books LEFT JOIN patients USING (patient_id)
WHERE voided IS NOT TRUE AND approved IS NOT TRUE
GROUP BY ALL
