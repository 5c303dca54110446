SELECT encounter_id, patient_id, admit_date, department, length_of_stay, readmitted_30d, cost_per_encounter,
       is_chronic, age_group, payer_type
FROM encounters LEFT JOIN patients USING (patient_id)
