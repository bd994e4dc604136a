-- Each patient's rows in every child table.
WITH per_patient AS (
    SELECT patient_id, count(encounter_id) AS encounters, ifnull(round(sum(total_claim_cost), 2), 0) AS total_cost,
           min(start_datetime) AS first_encounter, max(start_datetime) AS last_encounter
    FROM slv_patients LEFT JOIN slv_encounters USING (patient_id)
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM slv_conditions WHERE patient_id = p.patient_id) AS conditions,
       (SELECT count(*) FROM slv_medications WHERE patient_id = p.patient_id) AS medications,
       (SELECT count(*) FROM slv_observations WHERE patient_id = p.patient_id) AS observations,
       (SELECT count(*) FROM slv_procedures WHERE patient_id = p.patient_id) AS procedures,
       (SELECT count(*) FROM slv_allergies WHERE patient_id = p.patient_id) AS allergies,
       (SELECT count(*) FROM slv_immunizations WHERE patient_id = p.patient_id) AS immunizations,
       (SELECT count(*) FROM slv_careplans WHERE patient_id = p.patient_id) AS careplans
FROM per_patient p
