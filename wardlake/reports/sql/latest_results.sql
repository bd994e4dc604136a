-- Each patient's most recent result for every code.
SELECT DISTINCT ON (patient, code)
       patient AS patient_id, code AS observation_code, date_ts AS observation_datetime,
       value_text AS observation_value, trim(units, ' ') AS units, count(*) OVER (PARTITION BY patient, code) AS records
FROM raw_observations o
WHERE code IS NOT NULL AND date_ts IS NOT NULL AND patient IN (SELECT patient_id FROM slv_patients)
ORDER BY date_ts DESC, batch_id DESC, value_text DESC NULLS LAST, o.units DESC NULLS LAST
