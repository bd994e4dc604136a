-- The deliveries of patients or encounters, each with the one before it.
SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
FROM (SELECT batch_id FROM raw_patients UNION SELECT batch_id FROM raw_encounters)
