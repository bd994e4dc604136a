-- The patients, numbered by id.
SELECT (row_number() OVER (ORDER BY patient_id))::INTEGER AS patient_key, patient_id, first_name, middle_name,
       last_name, * EXCLUDE (patient_id, first_name, middle_name, last_name, _batch_id)
FROM slv_patients
