-- Silver prescriptions with their patient's key.
SELECT patient_id, patient_key, encounter_id, payer_id, m.* EXCLUDE (patient_id, encounter_id, payer_id)
FROM slv_medications m JOIN dim_patient USING (patient_id)
