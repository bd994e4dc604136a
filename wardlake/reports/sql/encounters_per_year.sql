-- Encounters per year of the date dimension.
SELECT year, count(*) AS total_encounters
FROM dated_encounters
GROUP BY ALL
ORDER BY ALL
