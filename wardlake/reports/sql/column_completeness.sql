-- Total, non-null, null and blank values of every feed column.
WITH counted AS (
    SELECT 'patients' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_patients
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'encounters' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_encounters
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'conditions' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_conditions
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'medications' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_medications
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'observations' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_observations
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'procedures' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_procedures
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'allergies' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_allergies
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'immunizations' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_immunizations
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'careplans' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))] FROM raw_careplans
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS total_records, value[2] AS valid_records,
       value[1] - value[2] AS null_records, value[2] - value[3] AS blank_records
FROM counted
WHERE name <> 'batch_id'
