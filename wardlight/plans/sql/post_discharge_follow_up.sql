SELECT department, count(*) AS discharges, count(*) FILTER (kind = 'shared') AS on_shared_accounts,
       count(*) FILTER (kind = 'unobservable') AS unobservable, count(*) FILTER (kind = 'seen') AS followed_up,
       avg((kind = 'seen')::INT) FILTER (kind IN ('seen', 'unseen')) AS follow_up_rate,
       avg(waited) FILTER (kind = 'seen') AS avg_days_to_visit,
       avg(readmitted_30d::INT) FILTER (kind = 'seen') AS readmit_rate_with_visit,
       avg(readmitted_30d::INT) FILTER (kind = 'unseen') AS readmit_rate_without_visit
FROM (
    SELECT *,
           CASE WHEN patient_id = 'P00001' THEN 'shared'
                WHEN (discharge_date + 1 >= first_day AND discharge_date + 14 <= last_day) IS NOT TRUE
                THEN 'unobservable'
                ELSE if(waited IS NULL, 'unseen', 'seen') END AS kind
    FROM stays s,
         (SELECT min(claim_date) AS first_day, max(least(claim_date, received_at::DATE)) AS last_day
          FROM claims WHERE claim_date IS NOT NULL),
         (SELECT min(claim_date - s.discharge_date) AS waited FROM claims c
          WHERE c.patient_id = s.patient_id AND claim_type = 'Outpatient'
            AND claim_date - s.discharge_date BETWEEN 1 AND 14)
    WHERE discharge_disposition IS DISTINCT FROM 'Expired'
)
GROUP BY department
