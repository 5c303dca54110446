WITH receipts AS (
    SELECT 'raw_patients' AS table_name, received_at::DATE AS received_on, ingest_seq FROM raw_patients
    UNION ALL SELECT 'raw_claims', received_at::DATE, ingest_seq FROM raw_claims
    UNION ALL SELECT 'raw_encounters', received_at::DATE, ingest_seq FROM raw_encounters
), days AS (
    SELECT table_name, received_on, count(ingest_seq) AS row_count
    FROM (
        SELECT table_name,
               unnest(generate_series(min(received_on), last_day, INTERVAL 1 DAY))::DATE AS received_on
        FROM receipts, (SELECT max(received_on) AS last_day FROM receipts) GROUP BY table_name, last_day
    ) LEFT JOIN receipts USING (table_name, received_on)
    GROUP BY ALL
), expectations AS (
    SELECT *, (SELECT avg(e.row_count) FROM days e
               WHERE e.table_name = d.table_name AND d.received_on - e.received_on IN (7, 14, 21, 28)
               HAVING count(*) = 4) AS expected_rows
    FROM days d
), judged AS (
    SELECT *, CASE WHEN abs(row_count - expected_rows) > greatest(expected_rows / 2, 5 * sqrt(expected_rows + 1))
                   THEN if(row_count > expected_rows, 'surge', 'drop') END AS verdict,
           sum(row_count) OVER (PARTITION BY table_name ORDER BY received_on) AS rows_so_far
    FROM expectations
)
SELECT table_name, received_on, row_count, expected_rows,
       max(verdict) OVER (PARTITION BY table_name, rows_so_far, row_count ORDER BY received_on) AS alert
FROM judged
