-- Each stay with the patient's first admission after its discharge.
SELECT *, coalesce(next_admission <= discharged + INTERVAL 720 HOUR, false) AS readmitted
FROM (
    SELECT stay.encounter_id, stay.patient_id, stay.discharged, later.admitted AS next_admission
    FROM inpatient_stays stay
    ASOF LEFT JOIN inpatient_stays later ON later.patient_id = stay.patient_id AND stay.discharged < later.admitted
)
