-- Encounters per class.
SELECT encounter_class, count(*) AS total_encounters
FROM slv_encounters
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
