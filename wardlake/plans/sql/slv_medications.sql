-- Coded prescriptions of known patients.
SELECT patient AS patient_id, start_ts AS medication_start_datetime, stop_ts AS medication_end_datetime,
       payer AS payer_id, encounter AS encounter_id, code AS medication_code,
       trim(description, ' ') AS medication_description, base_cost, payer_coverage, dispenses,
       totalcost AS total_cost, reasoncode AS reason_code, reasondescription AS reason_description
FROM raw_medications
WHERE code IS NOT NULL AND patient IN (SELECT patient_id FROM slv_patients)
