-- Each id with the smallest id that it reaches through shared document numbers.
WITH RECURSIVE numbers AS (
    SELECT DISTINCT id, document, number
    FROM raw_patients UNPIVOT (number FOR document IN (ssn, drivers, passport))
    WHERE trim(id, ' ') <> '' AND trim(number, ' ') <> ''
), reached AS (
    SELECT patient_id, patient_id AS other FROM slv_patients
    UNION
    SELECT patient_id, b.id
    FROM reached JOIN numbers a ON a.id = other JOIN numbers b USING (document, number)
)
SELECT patient_id, min(other) AS master_id, count(*) AS group_size
FROM reached
GROUP BY ALL
