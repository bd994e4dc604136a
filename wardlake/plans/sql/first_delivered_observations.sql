-- Observations of known patients, from the first delivery that brought each record.
SELECT patient AS patient_id, date_ts AS observation_datetime, encounter AS encounter_id,
       trim(category, ' ') AS category, code AS observation_code, trim(description, ' ') AS observation_description,
       value_text AS observation_value, trim(units, ' ') AS units, type_name AS value_type, batch_id AS _batch_id
FROM (
    SELECT *
    FROM raw_observations
    QUALIFY batch_id = min(batch_id) OVER (
        PARTITION BY date_ts, patient, encounter, category, code, description, value_text, units, type_name
    )
)
WHERE patient IN (SELECT patient_id FROM slv_patients)
