-- Each patient's row of a delivery, compared column by column with that of their previous delivery.
WITH fields AS (
    SELECT id, batch_id, column_name, field
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM patient_deliveries)
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (id, batch_id))))
), compared AS (
    SELECT id, batch_id, lag(batch_id) OVER history AS previous_batch_id,
           field IS DISTINCT FROM lag(field) OVER history AS differs
    FROM fields
    WINDOW history AS (PARTITION BY id, column_name ORDER BY batch_id)
)
SELECT id AS patient_id, batch_id, previous_batch_id,
       CASE WHEN previous_batch_id IS NULL THEN 'new' WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged' END
           AS change_type,
       CASE WHEN previous_batch_id IS NOT NULL THEN (count(*) FILTER (differs))::INTEGER END AS changed_columns
FROM compared
GROUP BY id, batch_id, previous_batch_id
