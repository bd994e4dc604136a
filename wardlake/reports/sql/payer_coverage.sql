-- What was claimed and covered per payer and year.
SELECT payer_id, year, count(*) AS encounters, round(sum(total_claim_cost), 2) AS claimed,
       round(sum(payer_coverage), 2) AS covered, round(claimed - covered, 2) AS uncovered,
       covered / nullif(claimed, 0) AS coverage_rate
FROM dated_encounters
WHERE total_claim_cost IS NOT NULL AND payer_coverage IS NOT NULL
GROUP BY payer_id, year
