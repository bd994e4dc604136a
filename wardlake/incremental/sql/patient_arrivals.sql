-- The delivery in which each patient first came.
SELECT id AS patient, min(batch_id) AS first_batch_id
FROM patient_deliveries
GROUP BY ALL
