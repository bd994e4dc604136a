-- The latest complete row of each id, if its patient is known.
SELECT patient AS patient_id, id AS careplan_id, start_dt AS careplan_start_date, stop_dt AS careplan_end_date,
       encounter AS encounter_id, code AS careplan_code, description AS careplan_description,
       reasoncode AS reason_code, reasondescription AS reason_description
FROM (
    SELECT DISTINCT ON (id) batch_id, * EXCLUDE (batch_id)
    FROM raw_careplans
    WHERE id IS NOT NULL AND patient IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
WHERE patient IN (SELECT patient_id FROM slv_patients)
