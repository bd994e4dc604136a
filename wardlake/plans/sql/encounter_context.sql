-- Each dated encounter with its patient's state at its start.
SELECT encounter_id, patient_id, start_datetime,
    (SELECT count(DISTINCT condition_code) FROM slv_conditions r WHERE r.patient_id = e.patient_id
        AND condition_start_date < e.start_datetime::DATE
        AND coalesce(condition_end_date >= e.start_datetime::DATE, true)) AS active_conditions,
    (SELECT count(DISTINCT medication_code) FROM slv_medications r WHERE r.patient_id = e.patient_id
        AND medication_start_datetime < e.start_datetime
        AND coalesce(medication_end_datetime >= e.start_datetime, true)) AS active_medications,
    (SELECT count(DISTINCT allergy_code) FROM slv_allergies r WHERE r.patient_id = e.patient_id
        AND allergy_start_date < e.start_datetime::DATE
        AND coalesce(allergy_end_date >= e.start_datetime::DATE, true)) AS active_allergies,
    (SELECT count(DISTINCT careplan_code) FROM slv_careplans r WHERE r.patient_id = e.patient_id
        AND careplan_start_date < e.start_datetime::DATE
        AND coalesce(careplan_end_date >= e.start_datetime::DATE, true)) AS active_careplans,
    (SELECT count(*) FROM slv_encounters r WHERE r.patient_id = e.patient_id AND r.start_datetime < e.start_datetime
        AND r.start_datetime >= e.start_datetime - INTERVAL 8760 HOURS) AS recent_encounters,
    (SELECT count(*) FROM slv_observations r WHERE r.patient_id = e.patient_id AND observation_datetime < e.start_datetime
        AND observation_datetime >= e.start_datetime - INTERVAL 8760 HOURS) AS recent_observations,
    (SELECT max(observation_datetime) FROM slv_observations r WHERE r.patient_id = e.patient_id
        AND observation_datetime < e.start_datetime) AS last_observed
FROM slv_encounters e
WHERE start_datetime IS NOT NULL
