-- The share of living patients who received each vaccine in each year.
WITH living AS (
    SELECT patient_id, year, count(*) OVER (PARTITION BY year) AS population
    FROM (SELECT *, unnest(generate_series(2010, 2030))::INTEGER AS year FROM slv_patients)
    WHERE year(birth_date) <= year AND (death_date IS NULL OR year(death_date) >= year)
)
SELECT year, immunization_code, count(*) AS doses, count(DISTINCT patient_id) AS vaccinated, population,
       vaccinated / population AS coverage
FROM slv_immunizations JOIN living USING (patient_id)
WHERE year(timezone('UTC', immunization_datetime)) = year
GROUP BY year, immunization_code, population
