-- Silver procedures with their patient's key.
SELECT patient_id, patient_key, encounter_id, p.* EXCLUDE (patient_id, encounter_id)
FROM slv_procedures p JOIN dim_patient USING (patient_id)
