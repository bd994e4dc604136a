-- Silver immunizations with their patient's key.
SELECT patient_id, patient_key, encounter_id, i.* EXCLUDE (patient_id, encounter_id)
FROM slv_immunizations i JOIN dim_patient USING (patient_id)
