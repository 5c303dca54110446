SELECT s.encounter_id, s.patient_id, s.department, s.admit_date, max(earlier.discharge_date) AS previous_discharge,
       (s.admit_date - previous_discharge)::INT AS days_since
FROM stays s JOIN stays earlier ON earlier.patient_id = s.patient_id AND earlier.discharge_date < s.admit_date
GROUP BY s.encounter_id, s.patient_id, s.department, s.admit_date
HAVING days_since <= 30
