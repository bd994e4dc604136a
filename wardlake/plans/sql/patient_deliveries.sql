-- The greatest raw row of each non-blank id in each delivery.
SELECT DISTINCT ON (id, batch_id) *
FROM raw_patients
WHERE trim(id, ' ') <> ''
ORDER BY ALL DESC NULLS LAST
