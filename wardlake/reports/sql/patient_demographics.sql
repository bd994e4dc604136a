-- Patients by gender, by race and by ethnicity.
SELECT attribute, attribute_value, count(*) AS patient_count
FROM slv_patients UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (gender, race, ethnicity))
GROUP BY ALL
ORDER BY 1, 3 DESC, 2 NULLS FIRST
