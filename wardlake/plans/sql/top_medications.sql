-- Prescriptions and their cost per medication code and description.
SELECT medication_code, medication_description, count(*) AS medication_count,
       round(sum(total_cost), 2) AS total_medication_cost
FROM slv_medications
GROUP BY ALL
ORDER BY 3 DESC, 1, 2 NULLS FIRST
