-- Encounters per month of the date dimension.
SELECT year, month, month_name, count(*) AS total_encounters
FROM dated_encounters
GROUP BY ALL
ORDER BY ALL
