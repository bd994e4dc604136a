-- Patients, encounters and their cost.
SELECT (SELECT count(*) FROM slv_patients) AS total_patients, count(*) AS total_encounters,
       round(sum(total_claim_cost), 2) AS total_healthcare_cost, round(avg(total_claim_cost), 2) AS avg_encounter_cost
FROM slv_encounters
