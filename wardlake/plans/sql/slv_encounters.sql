-- The latest complete row of each id, if its patient is known.
SELECT patient AS patient_id, id AS encounter_id, start_ts AS start_datetime, stop_ts AS end_datetime,
       organization AS organization_id, provider AS provider_id, payer AS payer_id,
       lower(trim(encounterclass, ' ')) AS encounter_class, code AS encounter_code,
       description AS encounter_description, base_encounter_cost, total_claim_cost, payer_coverage,
       reasoncode AS reason_code, reasondescription AS reason_description
FROM (
    SELECT DISTINCT ON (id) batch_id, * EXCLUDE (batch_id)
    FROM raw_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
WHERE patient IN (SELECT patient_id FROM slv_patients)
