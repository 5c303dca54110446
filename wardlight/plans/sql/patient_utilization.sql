SELECT patient_id, payer_type, e.n AS encounters, readmissions, total_days, total_cost,
       c.n AS claims, denied_claims, total_billed, total_approved, greatest(e.latest, c.latest) AS last_activity
FROM patients p,
LATERAL (
    SELECT count(*) AS n, count(*) FILTER (readmitted_30d) AS readmissions, max(admit_date) AS latest,
           coalesce(sum(length_of_stay), 0)::BIGINT AS total_days,
           coalesce(sum(cost_per_encounter), 0)::DECIMAL(22, 2) AS total_cost
    FROM encounters WHERE patient_id = p.patient_id
) e,
LATERAL (
    SELECT count(*) AS n, count(*) FILTER (NOT approved) AS denied_claims, max(claim_date) AS latest,
           coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS total_billed,
           coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved
    FROM claims WHERE patient_id = p.patient_id
) c
