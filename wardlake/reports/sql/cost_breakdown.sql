-- Each encounter's claim beside the cost of its items.
WITH priced AS (
    SELECT 'medication' AS kind, encounter_id, patient_id, total_cost AS price FROM slv_medications
    UNION ALL SELECT 'procedure', encounter_id, patient_id, base_cost FROM slv_procedures
    UNION ALL SELECT 'immunization', encounter_id, patient_id, base_cost FROM slv_immunizations
)
SELECT encounter_id, patient_id, total_claim_cost,
       ifnull(round(sum(price) FILTER (kind = 'medication'), 2), 0) AS medication_cost,
       ifnull(round(sum(price) FILTER (kind = 'procedure'), 2), 0) AS procedure_cost,
       ifnull(round(sum(price) FILTER (kind = 'immunization'), 2), 0) AS immunization_cost,
       count(kind) AS items
FROM slv_encounters LEFT JOIN priced USING (encounter_id, patient_id)
GROUP BY ALL
