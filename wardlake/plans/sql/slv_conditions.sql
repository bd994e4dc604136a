-- Coded diagnoses of known patients.
SELECT patient AS patient_id, start_dt AS condition_start_date, stop_dt AS condition_end_date,
       encounter AS encounter_id, code AS condition_code, trim(description, ' ') AS condition_description
FROM raw_conditions
WHERE code IS NOT NULL AND patient IN (SELECT patient_id FROM slv_patients)
