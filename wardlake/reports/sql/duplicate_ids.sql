-- Ids with several bronze rows, and how many of those rows differ.
WITH versions AS (
    SELECT 'patients' AS table_name, id, copies
    FROM (SELECT * EXCLUDE (batch_id), count(*) AS copies FROM raw_patients GROUP BY ALL)
    UNION ALL
    SELECT 'encounters', id, copies
    FROM (SELECT * EXCLUDE (batch_id), count(*) AS copies FROM raw_encounters GROUP BY ALL)
    UNION ALL
    SELECT 'careplans', id, copies
    FROM (SELECT * EXCLUDE (batch_id), count(*) AS copies FROM raw_careplans GROUP BY ALL)
)
SELECT table_name, id AS record_id, sum(copies)::BIGINT AS record_count, count(*) AS versions
FROM versions
GROUP BY ALL
HAVING record_count > 1
