-- Encounters, patients and cost by year, class and gender, with all subtotals.
SELECT grouping(year, encounter_class, gender)::INTEGER AS level, year, encounter_class, gender,
       count(*) AS encounters, count(DISTINCT patient_id) AS patients, round(sum(total_claim_cost), 2) AS total_cost
FROM dated_encounters JOIN slv_patients USING (patient_id)
GROUP BY CUBE (year, encounter_class, gender)
HAVING encounters > 0
