-- Rows per condition code and description.
SELECT condition_code, condition_description, count(*) AS condition_count
FROM slv_conditions
GROUP BY ALL
ORDER BY 3 DESC, 1, 2 NULLS FIRST
