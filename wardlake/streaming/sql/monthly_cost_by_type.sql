-- Number and cost of the encounters of each month and class.
SELECT year, month, encounter_class, count(*) AS total_encounters, round(sum(total_claim_cost), 2) AS total_cost
FROM dated_encounters
GROUP BY ALL
