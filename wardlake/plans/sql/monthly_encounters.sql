-- Number and cost of the encounters of each month.
SELECT year, month, month_name, count(*) AS total_encounters,
       round(sum(total_claim_cost), 2) AS total_cost, round(avg(total_claim_cost), 2) AS average_cost
FROM dated_encounters
GROUP BY ALL
ORDER BY ALL
