-- The rows of each gold table.
SELECT 'dim_patient' AS table_name, count(*) AS records FROM dim_patient
UNION ALL SELECT 'dim_date', DATE '2031-01-01' - DATE '2010-01-01'
UNION ALL SELECT 'fact_encounter', count(*) FROM fact_encounter
UNION ALL SELECT 'fact_condition', count(*) FROM fact_condition
UNION ALL SELECT 'fact_medication', count(*) FROM fact_medication
UNION ALL SELECT 'fact_observation', count(*) FROM fact_observation
UNION ALL SELECT 'fact_procedure', count(*) FROM fact_procedure
UNION ALL SELECT 'fact_immunization', count(*) FROM fact_immunization
