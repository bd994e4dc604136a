-- Rows per child fact by what their encounter id leads to.
WITH children AS (
    SELECT 'conditions' AS table_name, patient_id, encounter_id FROM slv_conditions
    UNION ALL SELECT 'medications', patient_id, encounter_id FROM slv_medications
    UNION ALL SELECT 'observations', patient_id, encounter_id FROM slv_observations
    UNION ALL SELECT 'procedures', patient_id, encounter_id FROM slv_procedures
    UNION ALL SELECT 'immunizations', patient_id, encounter_id FROM slv_immunizations
)
SELECT table_name,
       CASE
           WHEN c.encounter_id IS NULL THEN 'no_encounter'
           WHEN e.encounter_id IS NULL THEN 'unknown_encounter'
           WHEN e.patient_id <> c.patient_id THEN 'other_patient'
           ELSE 'linked'
       END AS status,
       count(*) AS records
FROM children c LEFT JOIN slv_encounters e ON e.encounter_id = c.encounter_id
GROUP BY ALL
