-- The monthly mart as a rebuild would give it after each delivery.
SELECT batch_id, year(timezone('UTC', start_ts))::INTEGER AS year, month(timezone('UTC', start_ts))::INTEGER AS month,
       count(*) AS total_encounters, round(sum(total_claim_cost), 2) AS total_cost
FROM encounter_states
WHERE year BETWEEN 2010 AND 2030
GROUP BY ALL
