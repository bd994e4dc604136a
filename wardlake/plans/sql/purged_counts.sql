WITH expired AS (SELECT patient_id FROM slv_patients WHERE death_date < DATE '2016-01-01'),
bronze AS (
    SELECT 'patients' AS feed, id AS patient_id FROM raw_patients
    UNION ALL SELECT 'encounters', patient FROM raw_encounters
    UNION ALL SELECT 'conditions', patient FROM raw_conditions
    UNION ALL SELECT 'medications', patient FROM raw_medications
    UNION ALL SELECT 'observations', patient FROM raw_observations
    UNION ALL SELECT 'procedures', patient FROM raw_procedures
    UNION ALL SELECT 'allergies', patient FROM raw_allergies
    UNION ALL SELECT 'immunizations', patient FROM raw_immunizations
    UNION ALL SELECT 'careplans', patient FROM raw_careplans
),
silver AS (
    SELECT 'patients' AS feed, patient_id FROM slv_patients
    UNION ALL SELECT 'conditions', patient_id FROM slv_conditions
    UNION ALL SELECT 'medications', patient_id FROM slv_medications
    UNION ALL SELECT 'observations', patient_id FROM slv_observations
    UNION ALL SELECT 'procedures', patient_id FROM slv_procedures
    UNION ALL SELECT 'allergies', patient_id FROM slv_allergies
    UNION ALL SELECT 'immunizations', patient_id FROM slv_immunizations
    -- Where the latest version of an id is erased, the latest of those left stands.
    UNION ALL SELECT 'encounters', patient FROM raw_encounters ANTI JOIN expired ON patient = patient_id
    WHERE id IS NOT NULL AND patient IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_id DESC, start_ts DESC NULLS LAST, stop_ts DESC NULLS LAST, patient DESC) = 1
    UNION ALL SELECT 'careplans', patient FROM raw_careplans ANTI JOIN expired ON patient = patient_id
    WHERE id IS NOT NULL AND patient IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY batch_id DESC, start_dt DESC NULLS LAST, stop_dt DESC NULLS LAST, patient DESC) = 1
)
SELECT table_name,
    (SELECT count(*) FROM bronze SEMI JOIN expired USING (patient_id) WHERE feed = table_name) AS erased,
    (SELECT count(*) FROM bronze ANTI JOIN expired USING (patient_id) WHERE feed = table_name) AS bronze_records,
    (SELECT count(*) FROM silver SEMI JOIN slv_patients USING (patient_id) ANTI JOIN expired USING (patient_id)
     WHERE feed = table_name) AS silver_records
FROM unnest(['patients', 'encounters', 'conditions', 'medications', 'observations', 'procedures', 'allergies',
    'immunizations', 'careplans']) AS feeds(table_name)
