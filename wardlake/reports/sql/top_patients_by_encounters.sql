-- The ten patients with the most encounters.
SELECT patient_id, count(*) AS encounter_count
FROM slv_encounters
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10
