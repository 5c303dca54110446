SELECT s.encounter_id, s.patient_id, s.discharge_date, min(later.admit_date) AS next_admit_date,
       coalesce(next_admit_date - s.discharge_date <= 30, false) AS returned_30d,
       s.readmitted_30d, returned_30d = s.readmitted_30d AS agrees
FROM stays s LEFT JOIN stays later ON later.patient_id = s.patient_id AND later.admit_date > s.discharge_date
GROUP BY s.encounter_id, s.patient_id, s.discharge_date, s.readmitted_30d
