-- The patient and delivery of every bronze row of the eight child feeds.
SELECT 'encounters' AS table_name, patient, batch_id FROM raw_encounters
UNION ALL SELECT 'conditions', patient, batch_id FROM raw_conditions
UNION ALL SELECT 'medications', patient, batch_id FROM raw_medications
UNION ALL SELECT 'observations', patient, batch_id FROM raw_observations
UNION ALL SELECT 'procedures', patient, batch_id FROM raw_procedures
UNION ALL SELECT 'allergies', patient, batch_id FROM raw_allergies
UNION ALL SELECT 'immunizations', patient, batch_id FROM raw_immunizations
UNION ALL SELECT 'careplans', patient, batch_id FROM raw_careplans
