-- Encounters that stop before they start, or start outside the patient's life.
WITH lived AS (
    SELECT *, timezone('UTC', start_datetime)::DATE AS start_day
    FROM slv_encounters JOIN slv_patients USING (patient_id)
)
SELECT encounter_id, 'stop_before_start' AS problem, patient_id FROM lived WHERE end_datetime < start_datetime
UNION ALL SELECT encounter_id, 'before_birth', patient_id FROM lived WHERE start_day < birth_date
UNION ALL SELECT encounter_id, 'after_death', patient_id FROM lived WHERE start_day > death_date
