-- Silver conditions with their patient's key.
SELECT patient_id, patient_key, encounter_id, c.* EXCLUDE (patient_id, encounter_id)
FROM slv_conditions c JOIN dim_patient USING (patient_id)
