-- The twenty encounters with the smallest ids, with their patients' names.
SELECT patient_id, first_name, last_name, encounter_id, encounter_class, start_datetime, encounter_description
FROM (SELECT * FROM slv_encounters ORDER BY encounter_id LIMIT 20) JOIN slv_patients USING (patient_id)
