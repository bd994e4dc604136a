-- Bronze rows per child feed, those without a valid patient, and those without any.
WITH feeds AS (
    SELECT unnest(['encounters', 'conditions', 'medications', 'observations', 'procedures', 'allergies',
                   'immunizations', 'careplans']) AS table_name
)
SELECT f.table_name, count(c.table_name) AS records, records - count(patient_id) AS orphans,
       records - count(patient) AS null_patients
FROM feeds f LEFT JOIN child_rows c ON c.table_name = f.table_name LEFT JOIN slv_patients ON patient = patient_id
GROUP BY f.table_name
