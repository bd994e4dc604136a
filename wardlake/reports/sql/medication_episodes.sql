-- An episode begins with each prescription that no earlier one of the same patient and drug reaches.
WITH periods AS (
    SELECT patient_id, medication_code, medication_start_datetime AS started, medication_end_datetime AS ended,
           total_cost
    FROM slv_medications
    WHERE started IS NOT NULL AND (ended IS NULL OR ended >= started)
), beginnings AS (
    SELECT DISTINCT patient_id, medication_code, started
    FROM periods p
    WHERE NOT EXISTS (
        SELECT 1
        FROM periods
        WHERE patient_id = p.patient_id AND medication_code = p.medication_code
          AND started < p.started AND (ended IS NULL OR ended >= p.started)
    )
)
SELECT patient_id, medication_code, b.started AS episode_start,
       CASE WHEN count(ended) = count(*) THEN max(ended) END AS episode_end,
       count(*) AS prescriptions, round(sum(total_cost), 2) AS total_cost
FROM periods ASOF JOIN beginnings b USING (patient_id, medication_code, started)
GROUP BY ALL
