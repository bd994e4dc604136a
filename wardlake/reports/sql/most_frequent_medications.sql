-- The ten most frequent medication descriptions.
SELECT medication_description, count(*) AS prescription_count
FROM slv_medications
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 10
