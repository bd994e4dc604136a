-- The headline figures as a rebuild would give them after each delivery.
WITH coded AS (
    SELECT 'Total Conditions' AS kpi_name, patient, code, batch_id FROM raw_conditions
    UNION ALL SELECT 'Total Medications', patient, code, batch_id FROM raw_medications
    UNION ALL SELECT 'Total Procedures', patient, code, batch_id FROM raw_procedures
    UNION ALL SELECT 'Total Immunizations', patient, code, batch_id FROM raw_immunizations
), amounts AS (
    SELECT kpi_name, 1::DOUBLE AS amount, greatest(batch_id, first_batch_id) AS entered, NULL AS replaced
    FROM coded JOIN patient_arrivals USING (patient)
    WHERE code IS NOT NULL
    UNION ALL SELECT 'Total Patients', 1, first_batch_id, NULL FROM patient_arrivals
    UNION ALL SELECT 'Total Encounters', 1, entered, replaced FROM encounter_periods
    UNION ALL SELECT 'Total Healthcare Cost', total_claim_cost, entered, replaced FROM encounter_periods
), figures AS (
    SELECT batch_id, 'Total ' || unnest(
        ['Patients', 'Encounters', 'Conditions', 'Medications', 'Procedures', 'Immunizations', 'Healthcare Cost']
    ) AS kpi_name
    FROM (SELECT batch_id FROM coded UNION SELECT batch_id FROM encounter_deliveries)
)
SELECT batch_id, kpi_name,
       ifnull(round(sum(amount) FILTER (entered <= batch_id AND (replaced IS NULL OR batch_id < replaced)), 2), 0)
           AS kpi_value
FROM figures LEFT JOIN amounts USING (kpi_name)
GROUP BY ALL
