-- The ten most frequent condition descriptions.
SELECT condition_description, count(*) AS condition_count
FROM slv_conditions
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 10
