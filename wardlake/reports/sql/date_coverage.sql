-- Encounters and their cost by where they start, relative to the date dimension.
SELECT CASE
           WHEN start_datetime IS NULL THEN 'no_start'
           WHEN start_datetime < TIMESTAMPTZ '2010-01-01 00:00:00+00' THEN 'before'
           WHEN start_datetime >= TIMESTAMPTZ '2031-01-01 00:00:00+00' THEN 'after'
           ELSE 'covered'
       END AS status,
       count(*) AS encounters, round(sum(total_claim_cost), 2) AS total_cost
FROM slv_encounters
GROUP BY ALL
