-- Coded doses of known patients.
SELECT patient AS patient_id, date_ts AS immunization_datetime, encounter AS encounter_id,
       code AS immunization_code, description AS immunization_description, base_cost
FROM raw_immunizations
WHERE code IS NOT NULL AND patient IN (SELECT patient_id FROM slv_patients)
