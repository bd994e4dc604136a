-- Coded procedures of known patients.
SELECT patient AS patient_id, start_ts AS procedure_start_datetime, stop_ts AS procedure_end_datetime,
       encounter AS encounter_id, code AS procedure_code, description AS procedure_description, base_cost,
       reasoncode AS reason_code, reasondescription AS reason_description
FROM raw_procedures
WHERE code IS NOT NULL AND patient IN (SELECT patient_id FROM slv_patients)
