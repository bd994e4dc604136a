-- Patients per pair of conditions, and the lift.
WITH diagnosed AS (
    SELECT *, count(*) OVER (PARTITION BY condition_code) AS with_code
    FROM (SELECT DISTINCT patient_id, condition_code FROM slv_conditions)
)
SELECT a.condition_code AS code_a, b.condition_code AS code_b, count(*) AS patients,
       patients * (SELECT count(*) FROM slv_patients) / (a.with_code * b.with_code) AS lift
FROM diagnosed a JOIN diagnosed b ON a.patient_id = b.patient_id AND a.condition_code < b.condition_code
GROUP BY code_a, code_b, a.with_code, b.with_code
