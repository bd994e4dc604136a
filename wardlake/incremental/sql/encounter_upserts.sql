-- How the silver encounters after each delivery differ from those before it.
WITH after_it AS (
    SELECT * FROM encounter_states
), before_it AS (
    SELECT d.batch_id, s.* EXCLUDE (batch_id)
    FROM encounter_deliveries d JOIN encounter_states s ON s.batch_id = d.previous_batch_id
), counted AS (
    SELECT batch_id, 'after' AS kind FROM after_it
    UNION ALL SELECT batch_id, 'before' FROM before_it
    UNION ALL SELECT batch_id, 'in both' FROM after_it JOIN before_it USING (batch_id, id)
    UNION ALL SELECT batch_id, 'same' FROM (SELECT * FROM after_it INTERSECT SELECT * FROM before_it)
)
SELECT batch_id,
       count(*) FILTER (kind = 'after') - count(*) FILTER (kind = 'in both') AS inserted,
       count(*) FILTER (kind = 'in both') - count(*) FILTER (kind = 'same') AS updated,
       count(*) FILTER (kind = 'before') - count(*) FILTER (kind = 'in both') AS deleted,
       count(*) FILTER (kind = 'after') AS records
FROM encounter_deliveries LEFT JOIN counted USING (batch_id)
GROUP BY ALL
