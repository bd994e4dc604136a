-- Each version that ever stood in silver: from the delivery `entered` until before the delivery `replaced`.
WITH versions AS (
    SELECT DISTINCT ON (id, batch_id) *
    FROM raw_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), successive AS (
    SELECT * REPLACE (lower(trim(encounterclass, ' ')) AS encounterclass),
           lead(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS replaced
    FROM versions
)
SELECT * EXCLUDE (batch_id, first_batch_id), greatest(batch_id, first_batch_id) AS entered
FROM successive JOIN patient_arrivals USING (patient)
