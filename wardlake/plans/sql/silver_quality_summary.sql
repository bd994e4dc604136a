-- Per silver table, the rows with and without the id or code that says what they are about.
SELECT *, total_records - valid_records AS null_records
FROM (
    SELECT 'patients' AS table_name, count(*) AS total_records, count(patient_id) AS valid_records FROM slv_patients
    UNION ALL SELECT 'encounters', count(*), count(encounter_id) FROM slv_encounters
    UNION ALL SELECT 'conditions', count(*), count(condition_code) FROM slv_conditions
    UNION ALL SELECT 'medications', count(*), count(medication_code) FROM slv_medications
    UNION ALL SELECT 'observations', count(*), count(observation_code) FROM slv_observations
    UNION ALL SELECT 'procedures', count(*), count(procedure_code) FROM slv_procedures
    UNION ALL SELECT 'allergies', count(*), count(allergy_code) FROM slv_allergies
    UNION ALL SELECT 'immunizations', count(*), count(immunization_code) FROM slv_immunizations
    UNION ALL SELECT 'careplans', count(*), count(careplan_id) FROM slv_careplans
)
