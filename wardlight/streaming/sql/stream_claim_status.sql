WITH decisions AS (
    SELECT DISTINCT claim_id, change_id, approved_amount,
           CASE WHEN voided THEN 'voided' WHEN approved THEN 'approved' WHEN NOT approved THEN 'denied'
                ELSE 'pending' END AS decision
    FROM claim_changes
)
SELECT claim_id, count(*) AS changes, max(change_id) AS last_change_id,
       last(decision ORDER BY change_id) AS status, last(approved_amount ORDER BY change_id) AS approved_amount,
       count(*) FILTER (decision = 'approved' AND previous = 'denied') AS overturns
FROM (SELECT *, lag(decision) OVER (PARTITION BY claim_id ORDER BY change_id) AS previous FROM decisions)
GROUP BY claim_id
