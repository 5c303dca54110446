SELECT nullif(patient_id, '') AS patient_id, age, nullif(gender, '') AS gender,
       nullif(primary_condition, '') AS primary_condition, nullif(payer_type, '') AS payer_type,
       enrollment_date, age_group, is_chronic
FROM patients
