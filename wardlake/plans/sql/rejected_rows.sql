-- Every row that does not reach silver, with the first reason that applies.
WITH numbered AS (
    SELECT 'patients' AS table_name, id AS record_id, NULL AS patient, NULL AS code, batch_id,
           coalesce(trim(id, ' '), '') = '' AS lacks_id, false AS lacks_code,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS age
    FROM raw_patients
    UNION ALL
    SELECT 'encounters', id, patient, code, batch_id, id IS NULL, false,
           row_number() OVER (
               PARTITION BY id, patient IS NULL
               ORDER BY batch_id DESC, start_ts DESC, stop_ts DESC, patient DESC, organization DESC, provider DESC,
                        payer DESC, encounterclass DESC, code DESC
           )
    FROM raw_encounters
    UNION ALL
    SELECT 'careplans', id, patient, code, batch_id, id IS NULL, false,
           row_number() OVER (
               PARTITION BY id, patient IS NULL
               ORDER BY batch_id DESC, start_dt DESC, stop_dt DESC, patient DESC, encounter DESC, code DESC
           )
    FROM raw_careplans
    UNION ALL SELECT 'observations', NULL, patient, code, batch_id, false, false, 1 FROM raw_observations
    UNION ALL SELECT 'conditions', NULL, patient, code, batch_id, false, code IS NULL, 1 FROM raw_conditions
    UNION ALL SELECT 'medications', NULL, patient, code, batch_id, false, code IS NULL, 1 FROM raw_medications
    UNION ALL SELECT 'procedures', NULL, patient, code, batch_id, false, code IS NULL, 1 FROM raw_procedures
    UNION ALL SELECT 'allergies', NULL, patient, code, batch_id, false, code IS NULL, 1 FROM raw_allergies
    UNION ALL SELECT 'immunizations', NULL, patient, code, batch_id, false, code IS NULL, 1 FROM raw_immunizations
)
SELECT table_name, record_id, patient, code, batch_id,
       CASE
           WHEN lacks_id THEN 'missing_id'
           WHEN table_name <> 'patients' AND patient IS NULL THEN 'missing_patient'
           WHEN lacks_code THEN 'missing_code'
           WHEN age > 1 THEN 'superseded'
           WHEN table_name <> 'patients' AND patient NOT IN (SELECT patient_id FROM slv_patients) THEN 'unknown_patient'
       END AS reason
FROM numbered
WHERE reason IS NOT NULL
