-- Silver encounters with their patient's key.
SELECT encounter_id, patient_key, patient_id, e.* EXCLUDE (encounter_id, patient_id)
FROM slv_encounters e JOIN dim_patient USING (patient_id)
