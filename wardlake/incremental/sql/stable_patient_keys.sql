-- The patients, numbered by their first delivery and then by id.
SELECT patient_id, (row_number() OVER (ORDER BY first_batch_id, patient_id))::INTEGER AS patient_key,
       first_batch_id, _batch_id AS last_batch_id, last_name, city, healthcare_expenses
FROM slv_patients JOIN patient_arrivals ON patient = patient_id
