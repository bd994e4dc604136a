-- Encounters and their cost per class.
SELECT encounter_class, count(*) AS encounters,
       round(sum(total_claim_cost), 2) AS total_cost, round(avg(total_claim_cost), 2) AS average_cost
FROM slv_encounters
GROUP BY ALL
ORDER BY 3 DESC, 1 NULLS FIRST
