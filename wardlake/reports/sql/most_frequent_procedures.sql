-- The ten most frequent procedure descriptions.
SELECT procedure_description, count(*) AS procedure_count
FROM slv_procedures
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 10
