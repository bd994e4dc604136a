-- Rows per child feed and delivery, and those whose patient came later or never.
SELECT table_name, batch_id, count(*) AS records, count(*) FILTER (batch_id < first_batch_id) AS before_patient,
       count(*) FILTER (first_batch_id IS NULL) AS without_patient
FROM child_rows LEFT JOIN patient_arrivals USING (patient)
GROUP BY ALL
