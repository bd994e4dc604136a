-- Coded allergies of known patients.
SELECT patient AS patient_id, start_dt AS allergy_start_date, stop_dt AS allergy_end_date,
       encounter AS encounter_id, code AS allergy_code, trim(description, ' ') AS allergy_description
FROM raw_allergies
WHERE code IS NOT NULL AND patient IN (SELECT patient_id FROM slv_patients)
