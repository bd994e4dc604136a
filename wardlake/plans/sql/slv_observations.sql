-- Observations of known patients, coded or not.
SELECT patient AS patient_id, date_ts AS observation_datetime, encounter AS encounter_id,
       trim(category, ' ') AS category, code AS observation_code, trim(description, ' ') AS observation_description,
       value_text AS observation_value, trim(units, ' ') AS units, type_name AS value_type
FROM raw_observations
WHERE patient IN (SELECT patient_id FROM slv_patients)
