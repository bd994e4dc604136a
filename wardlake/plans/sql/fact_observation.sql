-- Silver observations with their patient's key.
SELECT patient_id, patient_key, encounter_id, o.* EXCLUDE (patient_id, encounter_id)
FROM slv_observations o JOIN dim_patient USING (patient_id)
