-- Inpatient encounters with a start, and a stop that is not before it.
SELECT encounter_id, patient_id, start_datetime AS admitted, end_datetime AS discharged
FROM slv_encounters
WHERE encounter_class = 'inpatient' AND end_datetime >= start_datetime
