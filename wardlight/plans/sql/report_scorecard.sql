WITH figures (line_no, kpi, unit, hundredths, benchmark, target, notes) AS (
    SELECT 1, 'Total Patients', 'count', 100 * count(*), '—', NULL, 'Distinct patient ids' FROM patients
    UNION ALL
    SELECT 2, 'Total Encounters', 'count', 100 * count(*), '—', NULL, 'Stays and same-day visits' FROM encounters
    UNION ALL
    SELECT 3, 'Total Claims', 'count', 100 * count(*), '—', NULL, 'Resent claims count once' FROM claims
    UNION ALL
    SELECT 4, 'Avg Length of Stay (days)', '', round_even(100 * sum(length_of_stay) / count(length_of_stay), 0),
           '4.5', 450, 'Among encounters with a recorded length' FROM encounters
    UNION ALL
    SELECT 5, '30-Day Readmission Rate', '%', round_even(10000 * sum(readmitted_30d::INT) / count(readmitted_30d), 0),
           '15%', 1500, 'As flagged by the source system' FROM encounters
    UNION ALL
    SELECT 6, 'Avg Cost per Encounter', '$', round_even(100 * sum(cost_per_encounter) / count(cost_per_encounter), 0),
           '$4,000', NULL, 'All departments together' FROM encounters
    UNION ALL
    SELECT 7, 'Total Billed', '$', coalesce(100 * sum(claim_amount), 0),
           '—', NULL, 'Before the payers'' decisions' FROM claims
    UNION ALL
    SELECT 8, 'Total Approved', '$', coalesce(100 * sum(approved_amount), 0),
           '—', NULL, 'Allowed by the payers' FROM claims
    UNION ALL
    SELECT 9, 'Claims Denial Rate', '%', round_even(10000 * sum(denial_rate) / count(approved), 0),
           '5%', 500, 'Among decided claims' FROM claims
    UNION ALL
    SELECT 10, 'Chronic Patient %', '%', round_even(10000 * sum(is_chronic::INT) / count(*), 0),
           '—', NULL, 'Diabetes, Hypertension, CHF, COPD' FROM patients
)
SELECT line_no,
       kpi,
       CASE unit WHEN 'count' THEN format('{:,}', (hundredths / 100)::BIGINT)
                 WHEN '$' THEN format('${:,}', round_even(hundredths / 100, 0)::BIGINT)
                 ELSE (hundredths::BIGINT / 100)::VARCHAR || unit END AS value,
       benchmark,
       CASE WHEN target IS NULL THEN '—' WHEN hundredths <= target THEN '✓ Good' ELSE '⚠ High' END AS status,
       notes
FROM figures
