-- The share of patients with each condition, by gender and decade of birth.
WITH people AS (
    SELECT patient_id, gender, (floor(year(birth_date) / 10) * 10)::INTEGER AS birth_decade,
           count(*) OVER (PARTITION BY gender, birth_decade) AS population
    FROM slv_patients
)
SELECT condition_code, gender, birth_decade, count(DISTINCT patient_id) AS patients, population,
       patients / population AS prevalence
FROM slv_conditions JOIN people USING (patient_id)
GROUP BY condition_code, gender, birth_decade, population
